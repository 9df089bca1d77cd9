-- E-mail replaced by the hex SHA-256 of the salt followed by the part before the first '@'.
SELECT COD_CONTRATO, execution_ts,
       CASE WHEN DSC_EMAIL IS NULL THEN NULL
            WHEN DSC_EMAIL IN ('', 'NI', 'null') THEN DSC_EMAIL
            WHEN regexp_matches(DSC_EMAIL, '[^@]+') THEN sha256('k3Rv-sal-0425' || regexp_extract(DSC_EMAIL, '[^@]+'))
            ELSE NULL END AS DSC_EMAIL
FROM student_contracts
