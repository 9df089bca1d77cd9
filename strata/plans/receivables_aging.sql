-- Unpaid tuition titles per source system and overdue bucket on 2024-06-30.
WITH t AS (
    SELECT CASE WHEN starts_with(COD_CONTRATO_ORI, 'OLIMPO') THEN 'OLIMPO'
                WHEN starts_with(COD_CONTRATO_ORI, 'COLABORAR') THEN 'COLABORAR' ELSE '' END AS SISTEMA,
           date_diff('day', CAST(DAT_VENCIMENTO AS DATE), DATE '2024-06-30') AS days,
           VLR_TITULO - coalesce(VLR_PAGO, 0) AS open_amount
    FROM tuition_titles
    WHERE DAT_PAGAMENTO IS NULL
)
SELECT SISTEMA,
       CASE WHEN days <= 0 THEN 'A VENCER' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' WHEN days <= 180 THEN '91-180' ELSE '>180' END AS bucket,
       count(*) AS titles, CAST(sum(open_amount) AS DECIMAL(38,6)) AS open_amount
FROM t GROUP BY 1, 2
