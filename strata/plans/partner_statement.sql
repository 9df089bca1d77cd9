WITH entries AS (
    SELECT DISTINCT CardCode, DocDate AS entry_date, 1 AS rank, 'INVOICE' AS kind, COD_FILIAL, DocEntry AS doc_entry, 0 AS line_num, DocTotal AS amount
    FROM invoice_landing
    WHERE CANCELED = 'N' AND execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
    UNION ALL
    SELECT DISTINCT CardCode, DocDate, 2, 'CREDIT NOTE', COD_FILIAL, DocEntry, 0, -DocTotal
    FROM credit_note_landing
    WHERE CANCELED = 'N' AND execution_ts = (SELECT max(execution_ts) FROM credit_note_landing)
    UNION ALL
    SELECT DISTINCT CardCode, PayDate, 3, 'RECEIPT', COD_FILIAL, RctEntry, LineNum, -SumApplied
    FROM invoice_receipts
    WHERE Canceled = 'N'
)
SELECT CardCode, entry_date, kind, COD_FILIAL, doc_entry, line_num, amount,
    CAST(sum(amount) OVER (
        PARTITION BY CardCode ORDER BY entry_date, rank, COD_FILIAL, doc_entry, line_num ROWS UNBOUNDED PRECEDING
    ) AS DECIMAL(38, 6)) AS balance
FROM entries
