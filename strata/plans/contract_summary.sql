-- Brand, course and status joined by ' - ', NULLs skipped.
SELECT COD_CONTRATO, execution_ts, concat_ws(' - ', NOM_MARCA, NOM_CURSO, CLS_SITUACAO_CONTRATO_ALUNO) AS DSC_RESUMO
FROM student_contracts
