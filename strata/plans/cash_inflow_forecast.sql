WITH titles AS (
    SELECT date_trunc('month', DAT_VENCIMENTO)::DATE AS due_month, VLR_TITULO,
        CASE WHEN DAT_PAGAMENTO < DATE '2025-01-01' THEN date_diff('month', DAT_VENCIMENTO, DAT_PAGAMENTO) END AS paid_age
    FROM tuition_titles
),
rates AS (
    SELECT a.age, avg(CASE WHEN t.paid_age = a.age THEN 1.0 ELSE 0.0 END) AS rate
    FROM range(-60, 60) AS a(age)
    JOIN titles t ON t.due_month + to_months(CAST(a.age + 1 AS INTEGER)) <= DATE '2025-01-01'
        AND (t.paid_age IS NULL OR t.paid_age >= a.age)
    GROUP BY a.age
),
ahead AS (
    SELECT due_month, m.month::DATE AS forecast_month, date_diff('month', due_month, m.month) AS age, sum(VLR_TITULO) AS open_amount
    FROM titles, generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS m(month)
    WHERE paid_age IS NULL
    GROUP BY ALL
)
SELECT h.forecast_month, h.due_month, CAST(h.open_amount AS DECIMAL(38, 6)) AS open_amount,
    CAST(h.open_amount AS DOUBLE) * coalesce(r.rate, 0) * coalesce((
        SELECT product(1 - coalesce(q.rate, 0))
        FROM ahead e LEFT JOIN rates q ON q.age = e.age
        WHERE e.due_month = h.due_month AND e.forecast_month < h.forecast_month
    ), 1) AS expected_inflow
FROM ahead h LEFT JOIN rates r ON r.age = h.age
