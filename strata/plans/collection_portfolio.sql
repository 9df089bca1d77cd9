-- Collection portfolio over the raw tables: one row per person of the latest
-- contract batch, lookups reduced to the row whose values sort first.
WITH cur AS (
    SELECT COD_CONTRATO, COD_CPFCGC_PES, CLS_SITUACAO_CONTRATO_ALUNO
    FROM student_contracts
    WHERE execution_ts = (SELECT max(execution_ts) FROM student_contracts)
),
base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY COD_CPFCGC_PES
            ORDER BY COD_CONTRATO ASC NULLS LAST, CLS_SITUACAO_CONTRATO_ALUNO ASC NULLS LAST) AS rn
        FROM cur) WHERE rn = 1
),
course AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT COD_RA_ZEUS, TIP_CURSO_ZEUS, STA_OPERACAO_ZEUS,
               row_number() OVER (PARTITION BY COD_RA_ZEUS
                   ORDER BY TIP_CURSO_ZEUS ASC NULLS LAST, STA_OPERACAO_ZEUS ASC NULLS LAST) AS rn
        FROM course_status WHERE COD_RA_ZEUS IS NOT NULL) WHERE rn = 1
),
unpaid AS (
    SELECT COD_RA_IMNP, min(DSC_MOTIVO_MNP) AS DSC_MOTIVO_MAT
    FROM unpaid_enrolment WHERE COD_RA_IMNP IS NOT NULL GROUP BY COD_RA_IMNP
),
credit AS (
    SELECT COD_RA_ICMD, min(STA_COBRANCA_CMD) AS DSC_MOTIVO_CRE
    FROM credit_over_debt WHERE COD_RA_ICMD IS NOT NULL GROUP BY COD_RA_ICMD
),
products AS (
    SELECT cpfcgc_pes AS COD_RA_PEP, min(PROD || '-' || FLAG_CONTRATO) AS DSC_PROD_PEP
    FROM product_raw WHERE cpfcgc_pes IS NOT NULL GROUP BY cpfcgc_pes
),
clusters AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT ra_cob AS COD_RA_PMA, CLUSTER AS DSC_CLUSTER_PMA, modalidade AS DSC_CD_STATUS_COBRANCA,
               row_number() OVER (PARTITION BY ra_cob
                   ORDER BY CLUSTER ASC NULLS LAST, modalidade ASC NULLS LAST) AS rn
        FROM cluster_raw WHERE ra_cob IS NOT NULL) WHERE rn = 1
),
exempt AS (
    SELECT COD_CONTRATO_ISENCAO, min(DSC_MOTIVO_ISENCAO) AS DSC_MOTIVO_ISENCAO
    FROM exemptions GROUP BY COD_CONTRATO_ISENCAO
),
bureau AS (
    SELECT COD_CONTRATO_NEGATIVADO, min(NOM_ACAO) AS NOM_ACAO
    FROM bureau_actions GROUP BY COD_CONTRATO_NEGATIVADO
)
SELECT
    b.COD_CPFCGC_PES, b.COD_CONTRATO, b.CLS_SITUACAO_CONTRATO_ALUNO,
    c.TIP_CURSO_ZEUS, c.STA_OPERACAO_ZEUS, e.DSC_MOTIVO_ISENCAO,
    CASE WHEN u.COD_RA_IMNP IS NOT NULL THEN b.COD_CONTRATO END AS COD_CONTRATO_MAT,
    u.DSC_MOTIVO_MAT,
    CASE WHEN k.COD_RA_ICMD IS NOT NULL THEN b.COD_CONTRATO END AS COD_CONTRATO_CRE,
    k.DSC_MOTIVO_CRE, p.DSC_PROD_PEP, cl.DSC_CLUSTER_PMA, cl.DSC_CD_STATUS_COBRANCA, n.NOM_ACAO,
    CASE
        WHEN u.DSC_MOTIVO_MAT IS NOT NULL THEN 'MATRICULA NAO PAGA'
        WHEN e.DSC_MOTIVO_ISENCAO IS NOT NULL THEN e.DSC_MOTIVO_ISENCAO
        WHEN b.CLS_SITUACAO_CONTRATO_ALUNO IN ('12', '14', '17', '20', '22', '23', '33', '36', '37', 'Err')
            THEN 'FORA COBRANCA SITUACAO ACADEMICA'
        WHEN k.DSC_MOTIVO_CRE IS NOT NULL THEN 'CREDITO MAIOR QUE DEBITO'
        ELSE 'EM COBRANCA'
    END AS DSC_SITUACAO_COBRANCA,
    CASE WHEN n.NOM_ACAO = 'Negativacao Serasa' THEN 'SIM' ELSE 'NAO' END AS DSC_NEGATIVADO_SERASA,
    CASE WHEN n.NOM_ACAO = 'Negativacao Boa Vista' THEN 'SIM' ELSE 'NAO' END AS DSC_NEGATIVADO_BOA_VISTA
FROM base b
LEFT JOIN course c ON b.COD_CPFCGC_PES = c.COD_RA_ZEUS
LEFT JOIN unpaid u ON b.COD_CPFCGC_PES = u.COD_RA_IMNP
LEFT JOIN credit k ON b.COD_CPFCGC_PES = k.COD_RA_ICMD
LEFT JOIN products p ON b.COD_CPFCGC_PES = p.COD_RA_PEP
LEFT JOIN clusters cl ON b.COD_CPFCGC_PES = cl.COD_RA_PMA
LEFT JOIN exempt e ON b.COD_CONTRATO = e.COD_CONTRATO_ISENCAO
LEFT JOIN bureau n ON b.COD_CONTRATO = n.COD_CONTRATO_NEGATIVADO
