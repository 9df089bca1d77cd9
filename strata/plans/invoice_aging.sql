WITH batch AS (
    SELECT max(execution_ts) AS b FROM invoice_landing WHERE left(execution_ts, 8) <= '20240303'
),
invoices AS (
    SELECT DISTINCT l.* FROM invoice_landing l JOIN batch ON l.execution_ts = batch.b
    WHERE DocStatus = 'O' AND CANCELED = 'N'
),
received AS (
    SELECT COD_FILIAL, BaseEntry, sum(SumApplied) AS received
    FROM (SELECT DISTINCT * FROM invoice_receipts)
    WHERE Canceled = 'N' AND CAST(PayDate AS DATE) <= DATE '2024-03-03'
    GROUP BY ALL
),
opened AS (
    SELECT i.COD_FILIAL, DATE '2024-03-03' - CAST(i.DocDueDate AS DATE) AS late,
        i.DocTotal - coalesce(r.received, 0) AS open_amount
    FROM invoices i LEFT JOIN received r ON r.COD_FILIAL = i.COD_FILIAL AND r.BaseEntry = i.DocEntry
)
SELECT COD_FILIAL,
    CASE WHEN late IS NULL THEN 'no due date' WHEN late < 0 THEN 'not due' WHEN late <= 30 THEN '0-30'
        WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' WHEN late <= 180 THEN '91-180'
        ELSE 'over 180' END AS bucket,
    count(*) AS invoices, CAST(sum(open_amount) AS DECIMAL(38, 6)) AS open_amount
FROM opened WHERE open_amount > 0
GROUP BY ALL
