WITH invoices AS (
    SELECT DISTINCT * FROM invoice_landing WHERE execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
),
paid AS (
    SELECT COD_FILIAL, BaseEntry, sum(SumApplied) AS received, max(PayDate) AS last_paid
    FROM (SELECT DISTINCT * FROM invoice_receipts WHERE Canceled = 'N')
    GROUP BY ALL
)
SELECT i.COD_FILIAL, i.DocEntry, i.DocStatus, i.CANCELED, i.DocTotal,
    CAST(coalesce(p.received, 0) AS DECIMAL(38, 6)) AS received, p.last_paid,
    CAST(i.DocTotal - coalesce(p.received, 0) AS DECIMAL(38, 6)) AS open_amount,
    CASE WHEN p.COD_FILIAL IS NULL THEN 'UNPAID' WHEN i.DocTotal = p.received THEN 'PAID'
        WHEN i.DocTotal < p.received THEN 'OVERPAID' ELSE 'PARTIAL' END AS settlement
FROM invoices i LEFT JOIN paid p ON p.COD_FILIAL = i.COD_FILIAL AND p.BaseEntry = i.DocEntry
UNION ALL
SELECT p.COD_FILIAL, p.BaseEntry, NULL, NULL, NULL, CAST(p.received AS DECIMAL(38, 6)), p.last_paid, NULL, 'NO INVOICE'
FROM paid p
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.COD_FILIAL = p.COD_FILIAL AND i.DocEntry = p.BaseEntry)
