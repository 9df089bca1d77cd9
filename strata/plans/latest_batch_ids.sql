-- Latest batch id of each landing table.
SELECT 'invoice_landing' AS table_name, max(execution_ts) AS latest_batch FROM invoice_landing
UNION ALL SELECT 'credit_note_landing', max(execution_ts) FROM credit_note_landing
UNION ALL SELECT 'credit_line_landing', max(execution_ts) FROM credit_line_landing
UNION ALL SELECT 'student_contracts', max(execution_ts) FROM student_contracts
