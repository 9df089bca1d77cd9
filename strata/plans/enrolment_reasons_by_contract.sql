SELECT DISTINCT c.COD_CONTRATO AS COD_CONTRATO_MAT, u.DSC_MOTIVO_MNP AS DSC_MOTIVO_MAT
FROM student_contracts c
JOIN unpaid_enrolment u ON u.COD_RA_IMNP = c.COD_CPFCGC_PES
WHERE c.execution_ts = (SELECT max(execution_ts) FROM student_contracts)
