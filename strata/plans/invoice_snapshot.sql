-- Current invoice headers typed to the integration contract.
SELECT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry, TRY_CAST(Serial AS INTEGER) AS Serial,
       DocStatus, TRY_CAST(DocNum AS INTEGER) AS DocNum, CANCELED, DocTotal, DocDate, CardCode, CardName,
       TaxDate, Installmnt, SlpCode, ShipToCode, CtlAccount, U_statuscob, U_ObsCompl,
       TRY_CAST(TransID AS INTEGER) AS TransID, DocDueDate, DraftKey, U_addedIDContrato, ObjType,
       Status_Cobranca, SeriesStr, execution_ts
FROM invoice_landing
WHERE execution_ts = (SELECT max(execution_ts) FROM invoice_landing)
