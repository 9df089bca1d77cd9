WITH invoices AS (
    SELECT DISTINCT * FROM invoice_landing WHERE execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
),
receipts AS (
    SELECT DISTINCT * FROM invoice_receipts WHERE Canceled = 'N'
),
paid AS (
    SELECT COD_FILIAL, BaseEntry, sum(SumApplied) AS received FROM receipts GROUP BY ALL
),
owed AS (
    SELECT i.CardCode, i.COD_FILIAL, i.DocEntry, i.DocTotal - coalesce(p.received, 0) AS amount,
        sum(i.DocTotal - coalesce(p.received, 0)) OVER (PARTITION BY i.CardCode ORDER BY i.DocDueDate NULLS LAST, i.COD_FILIAL, i.DocEntry ROWS UNBOUNDED PRECEDING) AS upto
    FROM invoices i LEFT JOIN paid p ON p.COD_FILIAL = i.COD_FILIAL AND p.BaseEntry = i.DocEntry
    WHERE i.DocStatus = 'O' AND i.CANCELED = 'N' AND i.DocTotal - coalesce(p.received, 0) > 0
),
money AS (
    SELECT r.CardCode, r.COD_FILIAL, r.RctEntry, r.LineNum, r.SumApplied AS amount,
        sum(r.SumApplied) OVER (PARTITION BY r.CardCode ORDER BY r.PayDate, r.COD_FILIAL, r.RctEntry, r.LineNum ROWS UNBOUNDED PRECEDING) AS upto
    FROM receipts r
    WHERE r.SumApplied > 0 AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.COD_FILIAL = r.COD_FILIAL AND i.DocEntry = r.BaseEntry)
)
SELECT m.CardCode, m.COD_FILIAL AS receipt_branch, m.RctEntry, m.LineNum, o.COD_FILIAL AS invoice_branch, o.DocEntry,
    CAST(least(m.upto, o.upto) - greatest(m.upto - m.amount, o.upto - o.amount) AS DECIMAL(38, 6)) AS applied,
    CAST(o.upto - least(m.upto, o.upto) AS DECIMAL(38, 6)) AS still_open
FROM money m JOIN owed o ON m.CardCode = o.CardCode AND m.upto > o.upto - o.amount AND o.upto > m.upto - m.amount
