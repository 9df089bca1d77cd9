-- Mart: per month, the amount falling due, the amount received and the amount still open.
SELECT
    month,
    sum(expected_amount) AS expected_amount,
    sum(received_amount) AS received_amount,
    sum(open_amount) AS open_amount,
    sum(titles_due) AS titles_due,
    sum(titles_paid) AS titles_paid
FROM (
    SELECT due_month AS month, VLR_TITULO AS expected_amount, CAST(0 AS DECIMAL(19,6)) AS received_amount,
           CASE WHEN paid_month IS NULL THEN VLR_TITULO ELSE CAST(0 AS DECIMAL(19,6)) END AS open_amount,
           1 AS titles_due, 0 AS titles_paid
    FROM stg_title_receipts
    UNION ALL
    SELECT paid_month, CAST(0 AS DECIMAL(19,6)), coalesce(VLR_PAGO, CAST(0 AS DECIMAL(19,6))), CAST(0 AS DECIMAL(19,6)), 0, 1
    FROM stg_title_receipts
    WHERE paid_month IS NOT NULL
) AS movements
GROUP BY month
