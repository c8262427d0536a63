-- Landed row count of every source table.
WITH unused AS (SELECT 1)
SELECT 'registrations' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM registrations
UNION ALL
SELECT 'student_records' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM student_records
UNION ALL
SELECT 'applications' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM applications
UNION ALL
SELECT 'credentials' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM credentials
UNION ALL
SELECT 'term_grades' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM term_grades
UNION ALL
SELECT 'admission_index' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM admission_index
UNION ALL
SELECT 'persons' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM persons
UNION ALL
SELECT 'test_scores' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM test_scores
UNION ALL
SELECT 'school_records' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM school_records
UNION ALL
SELECT 'addresses' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM addresses
UNION ALL
SELECT 'student_attributes' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM student_attributes
UNION ALL
SELECT 'code_values' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM code_values
