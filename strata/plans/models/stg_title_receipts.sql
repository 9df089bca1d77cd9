-- Staging: one row per tuition title with its due and payment months, and when it was loaded.
SELECT
    COD_TITULO,
    date_format(DAT_VENCIMENTO, 'yyyy-MM') AS due_month,
    date_format(DAT_PAGAMENTO, 'yyyy-MM') AS paid_month,
    VLR_TITULO,
    VLR_PAGO,
    current_timestamp() AS loaded_at
FROM cash_flow_titles
