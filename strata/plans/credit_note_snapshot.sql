-- Current credit-note headers typed to the integration contract.
SELECT COD_FILIAL, TRY_CAST(DocEntry AS INTEGER) AS DocEntry, TRY_CAST(DocNum AS INTEGER) AS DocNum,
       DocType, CANCELED, DocStatus, InvntSttus, Transfered, ObjType, DocDate, DocDueDate, CardCode,
       CardName, Address, DocCur, DocRate, DocTotal, DocTotalFC, PaidToDate, PaidFC, Comments, JrnlMemo,
       TRY_CAST(TransId AS INTEGER) AS TransId, TRY_CAST(ReceiptNum AS INTEGER) AS ReceiptNum, GroupNum,
       TRY_CAST(DocTime AS SMALLINT) AS DocTime, execution_ts
FROM credit_note_landing
WHERE execution_ts = (SELECT max(execution_ts) FROM credit_note_landing)
