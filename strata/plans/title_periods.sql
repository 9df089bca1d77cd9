-- Competence period of each title as year/MM.
SELECT COD_TITULO, CAST(NUM_ANO_COMPETENCIA AS VARCHAR) || '/' || lpad(CAST(NUM_MES_COMPETENCIA AS VARCHAR), 2, '0') AS PERIODO
FROM tuition_titles
