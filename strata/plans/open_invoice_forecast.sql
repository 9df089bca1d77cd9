-- Open invoices of the latest batch (status O, not cancelled, repeats once) per branch and due month.
WITH cur AS (
    SELECT DISTINCT COD_FILIAL, DocEntry, DocStatus, CANCELED, DocDueDate, DocTotal
    FROM invoice_landing
    WHERE execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
      AND DocStatus = 'O' AND CANCELED = 'N'
)
SELECT COD_FILIAL, strftime(DocDueDate, '%Y-%m') AS due_month, count(*) AS open_invoices,
       CAST(sum(DocTotal) AS DECIMAL(38,6)) AS open_total
FROM cur GROUP BY 1, 2
