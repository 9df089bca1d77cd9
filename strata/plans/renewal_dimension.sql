-- This year's re-enrolment monthly titles tagged with their source system and cycle.
SELECT t.*,
       CASE WHEN starts_with(COD_CONTRATO_ORI, 'OLIMPO') THEN 'OLIMPO'
            WHEN starts_with(COD_CONTRATO_ORI, 'COLABORAR') THEN 'COLABORAR' ELSE '' END AS SISTEMA,
       CASE WHEN starts_with(COD_CONTRATO_ORI, 'OLIMPO') THEN 'OLIMPO'
            WHEN starts_with(COD_CONTRATO_ORI, 'COLABORAR') THEN 'COLABORAR' END AS NOM_CICLO
FROM tuition_titles t
WHERE NOM_NATUREZA_TITULO = 'MENSALIDADE' AND IND_NATUREZA_REMATRICULA = 'S' AND NUM_ANO_COMPETENCIA = 2024
