-- One row per contract: newest batch, newest update, greatest status (NULL lowest),
-- then the row whose values in column order sort first.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY COD_CONTRATO ORDER BY
        execution_ts DESC NULLS LAST, DAT_ATUALIZACAO DESC NULLS LAST,
        CLS_SITUACAO_CONTRATO_ALUNO DESC NULLS LAST,
        COD_CONTRATO, COD_CPFCGC_PES, CLS_SITUACAO_CONTRATO_ALUNO, NOM_ALUNO, DSC_EMAIL, NUM_TELEFONE,
        DAT_NASCIMENTO, DSC_ENDERECO, VLR_MENSALIDADE, NOM_MARCA, NOM_CURSO, DSC_DADOS_EXTRAS,
        DAT_ATUALIZACAO, execution_ts) AS rn
    FROM student_contracts)
WHERE rn = 1
