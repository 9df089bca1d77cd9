-- Person document replaced by the hex SHA-256 of the salt followed by the value.
SELECT COD_CONTRATO, execution_ts,
       CASE WHEN COD_CPFCGC_PES IS NULL THEN NULL
            WHEN COD_CPFCGC_PES IN ('', 'NI', 'null') THEN COD_CPFCGC_PES
            ELSE sha256('k3Rv-sal-0425' || COD_CPFCGC_PES) END AS COD_CPFCGC_PES
FROM student_contracts
