WITH batches AS (
    SELECT execution_ts, row_number() OVER (ORDER BY execution_ts) AS n FROM (SELECT DISTINCT execution_ts FROM invoice_landing)
),
states AS (
    SELECT DISTINCT l.* EXCLUDE (UpdateDate, execution_ts), b.n
    FROM invoice_landing l JOIN batches b USING (execution_ts)
),
-- Batches of one unchanged state less their rank: the same number within a run of consecutive batches.
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY COD_FILIAL, DocEntry, Serial, DocStatus, DocNum, CANCELED, DocTotal, DocDate, CardCode, CardName, TaxDate, Installmnt, SlpCode, ShipToCode, CtlAccount, U_statuscob, U_ObsCompl, TransID, DocDueDate, DraftKey, U_addedIDContrato, ObjType, Status_Cobranca, SeriesStr, DocCur, CreateDate ORDER BY n) AS run
    FROM states
)
SELECT r.COD_FILIAL, r.DocEntry, r.Serial, r.DocStatus, r.DocNum, r.CANCELED, r.DocTotal, r.DocDate, r.CardCode, r.CardName, r.TaxDate, r.Installmnt, r.SlpCode, r.ShipToCode, r.CtlAccount, r.U_statuscob, r.U_ObsCompl, r.TransID, r.DocDueDate, r.DraftKey, r.U_addedIDContrato, r.ObjType, r.Status_Cobranca, r.SeriesStr, r.DocCur, r.CreateDate,
    min(f.execution_ts) AS valid_from,
    (SELECT execution_ts FROM batches WHERE batches.n = max(r.n) + 1) AS valid_to
FROM runs r JOIN batches f ON f.n = r.n
GROUP BY r.COD_FILIAL, r.DocEntry, r.Serial, r.DocStatus, r.DocNum, r.CANCELED, r.DocTotal, r.DocDate, r.CardCode, r.CardName, r.TaxDate, r.Installmnt, r.SlpCode, r.ShipToCode, r.CtlAccount, r.U_statuscob, r.U_ObsCompl, r.TransID, r.DocDueDate, r.DraftKey, r.U_addedIDContrato, r.ObjType, r.Status_Cobranca, r.SeriesStr, r.DocCur, r.CreateDate, r.run
