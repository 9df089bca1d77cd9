-- Current credit-note lines reduced to the integration contract.
SELECT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry, TRY_CAST(BaseEntry AS INTEGER) AS BaseEntry,
       BaseType, execution_ts
FROM credit_line_landing
WHERE execution_ts = (SELECT max(execution_ts) FROM credit_line_landing)
