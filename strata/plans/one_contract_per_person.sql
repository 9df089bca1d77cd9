WITH contracts AS (
    SELECT *
    FROM student_contracts
    QUALIFY row_number() OVER (
        PARTITION BY COD_CONTRATO
        ORDER BY execution_ts DESC NULLS LAST, DAT_ATUALIZACAO DESC NULLS LAST,
            CLS_SITUACAO_CONTRATO_ALUNO DESC NULLS LAST,
            COD_CPFCGC_PES NULLS LAST,
            CLS_SITUACAO_CONTRATO_ALUNO NULLS LAST,
            NOM_ALUNO NULLS LAST,
            DSC_EMAIL NULLS LAST,
            NUM_TELEFONE NULLS LAST,
            DAT_NASCIMENTO NULLS LAST,
            DSC_ENDERECO NULLS LAST,
            VLR_MENSALIDADE NULLS LAST,
            NOM_MARCA NULLS LAST,
            NOM_CURSO NULLS LAST,
            DSC_DADOS_EXTRAS NULLS LAST,
            DAT_ATUALIZACAO NULLS LAST,
            execution_ts NULLS LAST
    ) = 1
)
SELECT *
FROM contracts
QUALIFY row_number() OVER (PARTITION BY COD_CPFCGC_PES ORDER BY COD_CONTRATO NULLS LAST) = 1
