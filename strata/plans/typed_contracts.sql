-- The contract extract with status, fee and update day typed in place.
SELECT COD_CONTRATO, COD_CPFCGC_PES,
       TRY_CAST(trunc(TRY_CAST(trim(CLS_SITUACAO_CONTRATO_ALUNO) AS DECIMAL(38,18))) AS INTEGER) AS COD_SITUACAO,
       NOM_ALUNO, DSC_EMAIL, NUM_TELEFONE, DAT_NASCIMENTO, DSC_ENDERECO,
       TRY_CAST(trim(VLR_MENSALIDADE) AS DECIMAL(19,2)) AS VLR_MENSALIDADE,
       NOM_MARCA, NOM_CURSO, DSC_DADOS_EXTRAS,
       CAST(try_strptime(DAT_ATUALIZACAO, '%Y-%m-%d %H:%M:%S') AS DATE) AS DT_ATUALIZACAO_DIA,
       execution_ts
FROM student_contracts
