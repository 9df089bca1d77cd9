-- Birth dates parsed from dd/MM/yyyy; anything else is NULL.
SELECT COD_CONTRATO, COD_CPFCGC_PES, CLS_SITUACAO_CONTRATO_ALUNO, NOM_ALUNO, DSC_EMAIL, NUM_TELEFONE,
       CASE WHEN regexp_full_match(DAT_NASCIMENTO, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(DAT_NASCIMENTO, '%d/%m/%Y') AS DATE) END AS DT_NASCIMENTO,
       DSC_ENDERECO, VLR_MENSALIDADE, NOM_MARCA, NOM_CURSO, DSC_DADOS_EXTRAS, DAT_ATUALIZACAO, execution_ts
FROM student_contracts
