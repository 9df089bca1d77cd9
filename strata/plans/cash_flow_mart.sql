-- Monthly cash flow of tuition titles: due, received and still open amounts.
WITH t AS (
    SELECT strftime(DAT_VENCIMENTO, '%Y-%m') AS due_month,
           CASE WHEN DAT_PAGAMENTO IS NOT NULL THEN strftime(DAT_PAGAMENTO, '%Y-%m') END AS paid_month,
           VLR_TITULO, VLR_PAGO
    FROM tuition_titles
),
m AS (
    SELECT due_month AS month, VLR_TITULO AS expected_amount, 0 AS received_amount,
           CASE WHEN paid_month IS NULL THEN VLR_TITULO ELSE 0 END AS open_amount, 1 AS titles_due, 0 AS titles_paid
    FROM t
    UNION ALL
    SELECT paid_month, 0, coalesce(VLR_PAGO, 0), 0, 0, 1 FROM t WHERE paid_month IS NOT NULL
)
SELECT month, CAST(sum(expected_amount) AS DECIMAL(38,6)), CAST(sum(received_amount) AS DECIMAL(38,6)),
       CAST(sum(open_amount) AS DECIMAL(38,6)), sum(titles_due), sum(titles_paid)
FROM m GROUP BY month
