-- Persons in collection with overdue tuition on 2024-03-05, largest debt first.
-- The placeholder "portfolio" stands for the statement of collection_portfolio.sql.
WITH owners AS (
    SELECT COD_CONTRATO, min(COD_CPFCGC_PES) AS person
    FROM student_contracts
    WHERE execution_ts = (SELECT max(execution_ts) FROM student_contracts)
    GROUP BY COD_CONTRATO
),
overdue AS (
    SELECT o.person, count(*) AS titles, sum(t.VLR_TITULO)::DECIMAL(38, 6) AS overdue_amount, min(t.DAT_VENCIMENTO) AS oldest_due
    FROM tuition_titles t
    JOIN owners o ON o.COD_CONTRATO = regexp_extract(t.COD_CONTRATO_ORI, '[0-9]+$') AND o.COD_CONTRATO <> ''
    WHERE t.DAT_VENCIMENTO < TIMESTAMP '2024-03-05'
      AND (t.DAT_PAGAMENTO IS NULL OR t.DAT_PAGAMENTO >= TIMESTAMP '2024-03-05')
    GROUP BY o.person
)
SELECT row_number() OVER (ORDER BY d.overdue_amount DESC, p.COD_CPFCGC_PES) AS place,
       p.COD_CPFCGC_PES, d.titles, d.overdue_amount, d.oldest_due,
       p.DSC_CLUSTER_PMA, p.DSC_CD_STATUS_COBRANCA, p.DSC_NEGATIVADO_SERASA, p.DSC_NEGATIVADO_BOA_VISTA
FROM overdue d
JOIN ({portfolio}) p ON p.COD_CPFCGC_PES = d.person
WHERE p.DSC_SITUACAO_COBRANCA = 'EM COBRANCA'
