-- Distinct person-reason pairs of unpaid enrolments and credits over debt.
SELECT COD_RA_IMNP AS person, DSC_MOTIVO_MNP AS reason FROM unpaid_enrolment
UNION
SELECT COD_RA_ICMD, STA_COBRANCA_CMD FROM credit_over_debt
