-- Business billing fact: current invoices with the credit notes whose lines return them.
WITH i AS (
    SELECT DISTINCT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry, TRY_CAST(DocNum AS INTEGER) AS DocNum,
           DocDate, CardCode, DocTotal, CANCELED, ObjType
    FROM invoice_landing WHERE execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
),
l AS (
    SELECT DISTINCT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry,
           TRY_CAST(BaseEntry AS INTEGER) AS BaseEntry, BaseType
    FROM credit_line_landing WHERE execution_ts = (SELECT max(execution_ts) FROM credit_line_landing)
),
n AS (
    SELECT DISTINCT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry, TRY_CAST(DocNum AS INTEGER) AS DocNum,
           DocDate, DocTotal, CANCELED
    FROM credit_note_landing WHERE execution_ts = (SELECT max(execution_ts) FROM credit_note_landing)
)
SELECT i.COD_FILIAL, i.DocEntry AS InvoiceDocEntry, i.DocNum AS InvoiceDocNum, i.DocDate AS InvoiceDocDate,
       i.CardCode, i.DocTotal AS InvoiceTotal, i.CANCELED AS InvoiceCanceled,
       l.DocEntry AS CreditDocEntry, n.DocNum AS CreditDocNum, n.DocDate AS CreditDocDate,
       n.DocTotal AS CreditTotal, n.CANCELED AS CreditCanceled, '20240306T020000' AS execution_ts
FROM i
LEFT JOIN l ON i.COD_FILIAL = l.COD_FILIAL AND i.DocEntry = l.BaseEntry
           AND TRY_CAST(trim(i.ObjType) AS INTEGER) = l.BaseType
LEFT JOIN n ON l.COD_FILIAL = n.COD_FILIAL AND l.DocEntry = n.DocEntry
