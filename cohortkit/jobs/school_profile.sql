-- High-school records with the school decoded.
WITH schools AS (
    SELECT UPPER(TRIM(code)) AS code,
           MIN(STRUCT_PACK(d := description, c := city, s := state, z := zip)) AS v
    FROM code_values
    WHERE UPPER(TRIM(code_domain)) = 'SCHOOL'
    GROUP BY 1
)
SELECT r.student_id, r.school_code, r.class_rank, r.class_size, r.percentile,
       k.v.d AS hs_name, k.v.c AS hs_city, k.v.s AS hs_state, k.v.z AS hs_zip
FROM school_records r
LEFT JOIN schools k ON k.code = r.school_code
