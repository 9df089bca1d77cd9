-- Invoice documents inserted, updated or deleted between the two latest landing batches.
WITH b AS (SELECT DISTINCT execution_ts FROM invoice_landing),
b1 AS (SELECT max(execution_ts) AS v FROM b),
b0 AS (SELECT max(execution_ts) AS v FROM b WHERE execution_ts < (SELECT v FROM b1)),
n AS (SELECT DISTINCT * EXCLUDE (execution_ts, UpdateDate) FROM invoice_landing WHERE execution_ts = (SELECT v FROM b1)),
o AS (SELECT DISTINCT * EXCLUDE (execution_ts, UpdateDate) FROM invoice_landing WHERE execution_ts = (SELECT v FROM b0)),
j AS (
    SELECT coalesce(n.COD_FILIAL, o.COD_FILIAL) AS COD_FILIAL, coalesce(n.DocEntry, o.DocEntry) AS DocEntry,
           CASE WHEN o.DocEntry IS NULL THEN 'INSERTED'
                WHEN n.DocEntry IS NULL THEN 'DELETED'
                WHEN (n.Serial IS DISTINCT FROM o.Serial
                  OR n.DocStatus IS DISTINCT FROM o.DocStatus
                  OR n.DocNum IS DISTINCT FROM o.DocNum
                  OR n.CANCELED IS DISTINCT FROM o.CANCELED
                  OR n.DocTotal IS DISTINCT FROM o.DocTotal
                  OR n.DocDate IS DISTINCT FROM o.DocDate
                  OR n.CardCode IS DISTINCT FROM o.CardCode
                  OR n.CardName IS DISTINCT FROM o.CardName
                  OR n.TaxDate IS DISTINCT FROM o.TaxDate
                  OR n.Installmnt IS DISTINCT FROM o.Installmnt
                  OR n.SlpCode IS DISTINCT FROM o.SlpCode
                  OR n.ShipToCode IS DISTINCT FROM o.ShipToCode
                  OR n.CtlAccount IS DISTINCT FROM o.CtlAccount
                  OR n.U_statuscob IS DISTINCT FROM o.U_statuscob
                  OR n.U_ObsCompl IS DISTINCT FROM o.U_ObsCompl
                  OR n.TransID IS DISTINCT FROM o.TransID
                  OR n.DocDueDate IS DISTINCT FROM o.DocDueDate
                  OR n.DraftKey IS DISTINCT FROM o.DraftKey
                  OR n.U_addedIDContrato IS DISTINCT FROM o.U_addedIDContrato
                  OR n.ObjType IS DISTINCT FROM o.ObjType
                  OR n.Status_Cobranca IS DISTINCT FROM o.Status_Cobranca
                  OR n.SeriesStr IS DISTINCT FROM o.SeriesStr
                  OR n.DocCur IS DISTINCT FROM o.DocCur
                  OR n.CreateDate IS DISTINCT FROM o.CreateDate) THEN 'UPDATED' END AS change,
           CASE WHEN n.DocEntry IS NOT NULL THEN n.DocStatus ELSE o.DocStatus END AS DocStatus,
           CASE WHEN n.DocEntry IS NOT NULL THEN n.CANCELED ELSE o.CANCELED END AS CANCELED,
           CASE WHEN n.DocEntry IS NOT NULL THEN n.DocTotal ELSE o.DocTotal END AS DocTotal,
           o.DocTotal AS old_total
    FROM n FULL OUTER JOIN o ON n.COD_FILIAL = o.COD_FILIAL AND n.DocEntry = o.DocEntry
)
SELECT * FROM j WHERE change IS NOT NULL
