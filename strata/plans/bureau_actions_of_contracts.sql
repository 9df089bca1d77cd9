SELECT a.COD_CONTRATO_NEGATIVADO, a.NOM_ACAO
FROM bureau_actions a
WHERE a.COD_CONTRATO_NEGATIVADO IN (
    SELECT COD_CONTRATO FROM student_contracts
    WHERE execution_ts = (SELECT max(execution_ts) FROM student_contracts)
)
