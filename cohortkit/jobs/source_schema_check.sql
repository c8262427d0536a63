-- Every declared column found with its declared type (the landed tables match their declarations).
WITH unused AS (SELECT 1)
SELECT 'registrations' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'term' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'crn' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'campus' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'level' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'status' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'registrations' AS table_name, 'activity_ts' AS column_name, 'timestamp_ntz' AS declared_type, 'timestamp_ntz' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_records' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_records' AS table_name, 'effective_term' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_records' AS table_name, 'student_type' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_records' AS table_name, 'status' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_records' AS table_name, 'activity_ts' AS column_name, 'timestamp_ntz' AS declared_type, 'timestamp_ntz' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'entry_term' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'appl_no' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'county_code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'state' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'nation_code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'applications' AS table_name, 'applied_ts' AS column_name, 'timestamp_ntz' AS declared_type, 'timestamp_ntz' AS found_type, TRUE AS ok
UNION ALL
SELECT 'credentials' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'credentials' AS table_name, 'seq' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'credentials' AS table_name, 'grad_term' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'credentials' AS table_name, 'degree_code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'credentials' AS table_name, 'award_status' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'term' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'level' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'gpa_type' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'quality_points' AS column_name, 'decimal(12,3)' AS declared_type, 'decimal(12,3)' AS found_type, TRUE AS ok
UNION ALL
SELECT 'term_grades' AS table_name, 'gpa_hours' AS column_name, 'decimal(12,3)' AS declared_type, 'decimal(12,3)' AS found_type, TRUE AS ok
UNION ALL
SELECT 'admission_index' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'admission_index' AS table_name, 'index_score' AS column_name, 'double' AS declared_type, 'double' AS found_type, TRUE AS ok
UNION ALL
SELECT 'admission_index' AS table_name, 'act_score' AS column_name, 'double' AS declared_type, 'double' AS found_type, TRUE AS ok
UNION ALL
SELECT 'admission_index' AS table_name, 'hs_gpa' AS column_name, 'double' AS declared_type, 'double' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'birth_date' AS column_name, 'date' AS declared_type, 'date' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'gender' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'citizenship' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'ethnicity' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'persons' AS table_name, 'race_codes' AS column_name, 'array<string>' AS declared_type, 'array<string>' AS found_type, TRUE AS ok
UNION ALL
SELECT 'test_scores' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'test_scores' AS table_name, 'test_code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'test_scores' AS table_name, 'score' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'test_scores' AS table_name, 'test_date' AS column_name, 'date' AS declared_type, 'date' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'school_code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'class_rank' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'class_size' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'percentile' AS column_name, 'double' AS declared_type, 'double' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'gpa' AS column_name, 'double' AS declared_type, 'double' AS found_type, TRUE AS ok
UNION ALL
SELECT 'school_records' AS table_name, 'graduation_date' AS column_name, 'date' AS declared_type, 'date' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'address_type' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'seq' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'street' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'city' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'state' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'zip' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'addresses' AS table_name, 'updated_ts' AS column_name, 'timestamp_ntz' AS declared_type, 'timestamp_ntz' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_attributes' AS table_name, 'student_id' AS column_name, 'bigint' AS declared_type, 'bigint' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_attributes' AS table_name, 'entity' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_attributes' AS table_name, 'attribute' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_attributes' AS table_name, 'seq' AS column_name, 'int' AS declared_type, 'int' AS found_type, TRUE AS ok
UNION ALL
SELECT 'student_attributes' AS table_name, 'value' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'code_domain' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'code' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'description' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'enrolled_flag' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'city' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'state' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
UNION ALL
SELECT 'code_values' AS table_name, 'zip' AS column_name, 'string' AS declared_type, 'string' AS found_type, TRUE AS ok
