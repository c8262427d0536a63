-- Type, present and missing counts per source column.
WITH unused AS (SELECT 1)
SELECT 'registrations' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'term' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN term IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN term IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'crn' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN crn IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN crn IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'campus' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN campus IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN campus IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'level' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN level IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN level IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'status' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN status IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN status IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'activity_ts' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN activity_ts IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN activity_ts IS NULL THEN 1 END) AS BIGINT) AS missing FROM registrations
UNION ALL
SELECT 'student_records' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_records
UNION ALL
SELECT 'student_records' AS table_name, 'effective_term' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN effective_term IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN effective_term IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_records
UNION ALL
SELECT 'student_records' AS table_name, 'student_type' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_type IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_type IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_records
UNION ALL
SELECT 'student_records' AS table_name, 'status' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN status IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN status IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_records
UNION ALL
SELECT 'student_records' AS table_name, 'activity_ts' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN activity_ts IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN activity_ts IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_records
UNION ALL
SELECT 'applications' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'entry_term' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN entry_term IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN entry_term IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'appl_no' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN appl_no IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN appl_no IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'county_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN county_code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN county_code IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'state' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'nation_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN nation_code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN nation_code IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'applications' AS table_name, 'applied_ts' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN applied_ts IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN applied_ts IS NULL THEN 1 END) AS BIGINT) AS missing FROM applications
UNION ALL
SELECT 'credentials' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM credentials
UNION ALL
SELECT 'credentials' AS table_name, 'seq' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS missing FROM credentials
UNION ALL
SELECT 'credentials' AS table_name, 'grad_term' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN grad_term IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN grad_term IS NULL THEN 1 END) AS BIGINT) AS missing FROM credentials
UNION ALL
SELECT 'credentials' AS table_name, 'degree_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN degree_code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN degree_code IS NULL THEN 1 END) AS BIGINT) AS missing FROM credentials
UNION ALL
SELECT 'credentials' AS table_name, 'award_status' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN award_status IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN award_status IS NULL THEN 1 END) AS BIGINT) AS missing FROM credentials
UNION ALL
SELECT 'term_grades' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'term_grades' AS table_name, 'term' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN term IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN term IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'term_grades' AS table_name, 'level' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN level IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN level IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'term_grades' AS table_name, 'gpa_type' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN gpa_type IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN gpa_type IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'term_grades' AS table_name, 'quality_points' AS column_name, 'decimal(12,3)' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN quality_points IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN quality_points IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'term_grades' AS table_name, 'gpa_hours' AS column_name, 'decimal(12,3)' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN gpa_hours IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN gpa_hours IS NULL THEN 1 END) AS BIGINT) AS missing FROM term_grades
UNION ALL
SELECT 'admission_index' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM admission_index
UNION ALL
SELECT 'admission_index' AS table_name, 'index_score' AS column_name, 'double' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN index_score IS NULL OR isnan(index_score) THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN index_score IS NULL OR isnan(index_score) THEN 1 END) AS BIGINT) AS missing FROM admission_index
UNION ALL
SELECT 'admission_index' AS table_name, 'act_score' AS column_name, 'double' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN act_score IS NULL OR isnan(act_score) THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN act_score IS NULL OR isnan(act_score) THEN 1 END) AS BIGINT) AS missing FROM admission_index
UNION ALL
SELECT 'admission_index' AS table_name, 'hs_gpa' AS column_name, 'double' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN hs_gpa IS NULL OR isnan(hs_gpa) THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN hs_gpa IS NULL OR isnan(hs_gpa) THEN 1 END) AS BIGINT) AS missing FROM admission_index
UNION ALL
SELECT 'persons' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'birth_date' AS column_name, 'date' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN birth_date IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN birth_date IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'gender' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN gender IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN gender IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'citizenship' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN citizenship IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN citizenship IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'ethnicity' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN ethnicity IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN ethnicity IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'race_codes' AS column_name, 'array<string>' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN race_codes IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN race_codes IS NULL THEN 1 END) AS BIGINT) AS missing FROM persons
UNION ALL
SELECT 'test_scores' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM test_scores
UNION ALL
SELECT 'test_scores' AS table_name, 'test_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN test_code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN test_code IS NULL THEN 1 END) AS BIGINT) AS missing FROM test_scores
UNION ALL
SELECT 'test_scores' AS table_name, 'score' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN score IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN score IS NULL THEN 1 END) AS BIGINT) AS missing FROM test_scores
UNION ALL
SELECT 'test_scores' AS table_name, 'test_date' AS column_name, 'date' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN test_date IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN test_date IS NULL THEN 1 END) AS BIGINT) AS missing FROM test_scores
UNION ALL
SELECT 'school_records' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'school_code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN school_code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN school_code IS NULL THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'class_rank' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN class_rank IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN class_rank IS NULL THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'class_size' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN class_size IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN class_size IS NULL THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'percentile' AS column_name, 'double' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN percentile IS NULL OR isnan(percentile) THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN percentile IS NULL OR isnan(percentile) THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'gpa' AS column_name, 'double' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN gpa IS NULL OR isnan(gpa) THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN gpa IS NULL OR isnan(gpa) THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'school_records' AS table_name, 'graduation_date' AS column_name, 'date' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN graduation_date IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN graduation_date IS NULL THEN 1 END) AS BIGINT) AS missing FROM school_records
UNION ALL
SELECT 'addresses' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'address_type' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN address_type IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN address_type IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'seq' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'street' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN street IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN street IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'city' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN city IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN city IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'state' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'zip' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN zip IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN zip IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'addresses' AS table_name, 'updated_ts' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN updated_ts IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN updated_ts IS NULL THEN 1 END) AS BIGINT) AS missing FROM addresses
UNION ALL
SELECT 'student_attributes' AS table_name, 'student_id' AS column_name, 'bigint' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN student_id IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_attributes
UNION ALL
SELECT 'student_attributes' AS table_name, 'entity' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN entity IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN entity IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_attributes
UNION ALL
SELECT 'student_attributes' AS table_name, 'attribute' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN attribute IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN attribute IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_attributes
UNION ALL
SELECT 'student_attributes' AS table_name, 'seq' AS column_name, 'int' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN seq IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_attributes
UNION ALL
SELECT 'student_attributes' AS table_name, 'value' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN value IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN value IS NULL THEN 1 END) AS BIGINT) AS missing FROM student_attributes
UNION ALL
SELECT 'code_values' AS table_name, 'code_domain' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN code_domain IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN code_domain IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'code' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN code IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN code IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN description IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN description IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'enrolled_flag' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN enrolled_flag IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN enrolled_flag IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'city' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN city IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN city IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'state' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN state IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
UNION ALL
SELECT 'code_values' AS table_name, 'zip' AS column_name, 'string' AS data_type, CAST(COUNT(*) - COUNT(CASE WHEN zip IS NULL THEN 1 END) AS BIGINT) AS present, CAST(COUNT(CASE WHEN zip IS NULL THEN 1 END) AS BIGINT) AS missing FROM code_values
