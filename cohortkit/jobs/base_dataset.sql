-- The 25-column cohort table, one row per combination of admission-index row, school, latest application and home address.
WITH enrolled AS (
    SELECT DISTINCT r.term, r.student_id
    FROM registrations r
    WHERE NULLIF(UPPER(TRIM(r.campus)), '') <> 'XXX'
      AND UPPER(TRIM(r.level)) = 'UG'
      AND UPPER(TRIM(r.status)) IN (
          SELECT UPPER(TRIM(c.code))
          FROM code_values c
          WHERE UPPER(TRIM(c.code_domain)) = 'REG_STATUS'
            AND UPPER(TRIM(c.enrolled_flag)) = 'Y')
),
records AS (
    SELECT DISTINCT student_id, effective_term,
           UPPER(TRIM(student_type)) AS student_type,
           UPPER(TRIM(status)) AS status
    FROM student_records
),
in_force AS (
    SELECT e.term, e.student_id, s.effective_term, s.student_type, s.status
    FROM enrolled e
    JOIN records s
      ON s.student_id = e.student_id
     AND s.effective_term = (SELECT MAX(s2.effective_term)
                               FROM student_records s2
                              WHERE s2.student_id = e.student_id
                                AND s2.effective_term <= e.term)
),
roster AS (
    SELECT term, student_id, student_type,
           CASE WHEN effective_term = term AND student_type IS NOT NULL
                THEN 'Y' ELSE 'N' END AS first_term_flag,
           CAST(CAST(term AS INTEGER) + 100 AS VARCHAR) AS next_fall,
           CAST(CAST(term AS INTEGER) + 200 AS VARCHAR) AS second_fall
    FROM in_force
    WHERE SUBSTR(term, 5, 2) = '40'
      AND term BETWEEN '201240' AND '202040'
      AND status = 'AS'
),
cohort AS (
    SELECT DISTINCT term, student_id
    FROM roster
    WHERE first_term_flag = 'Y' AND student_type = 'F'
),
status AS (
    SELECT c.term, c.student_id,
           CASE WHEN EXISTS (SELECT 1 FROM credentials d
                              WHERE d.student_id = c.student_id
                                AND d.grad_term <= CAST(CAST(c.term AS INTEGER) + 100 AS VARCHAR))
                THEN 'Graduated'
                WHEN EXISTS (SELECT 1 FROM roster r
                              WHERE r.student_id = c.student_id
                                AND r.term = CAST(CAST(c.term AS INTEGER) + 100 AS VARCHAR))
                THEN 'Retained'
                ELSE 'Did not retain' END AS status_year_one,
           CASE WHEN EXISTS (SELECT 1 FROM credentials d
                              WHERE d.student_id = c.student_id
                                AND d.grad_term <= CAST(CAST(c.term AS INTEGER) + 200 AS VARCHAR))
                THEN 'Graduated'
                WHEN EXISTS (SELECT 1 FROM roster r
                              WHERE r.student_id = c.student_id
                                AND r.term = CAST(CAST(c.term AS INTEGER) + 200 AS VARCHAR))
                THEN 'Retained'
                ELSE 'Did not retain' END AS status_year_two
    FROM cohort c
),
scores AS (
    SELECT student_id,
           MAX(CASE WHEN code = 'A05' THEN value END) AS act_composite,
           MAX(CASE WHEN code IN ('A02', 'A02N') THEN value END) AS act_math
    FROM (SELECT student_id, UPPER(TRIM(test_code)) AS code,
                 CASE WHEN regexp_full_match(TRIM(score), '[0-9]+')
                      THEN TRY_CAST(TRIM(score) AS DOUBLE) END AS value
            FROM test_scores) s
    WHERE code IN ('A05', 'A02', 'A02N')
    GROUP BY student_id
),
schools AS (
    SELECT UPPER(TRIM(code)) AS code,
           MIN(STRUCT_PACK(d := description, c := city, s := state, z := zip)) AS v
    FROM code_values
    WHERE UPPER(TRIM(code_domain)) = 'SCHOOL'
    GROUP BY 1
),
person_codes AS (
    SELECT student_id, UPPER(TRIM(citizenship)) AS cit, UPPER(TRIM(ethnicity)) AS eth,
           list_transform(list_filter(race_codes, lambda x: x IS NOT NULL), lambda x: UPPER(TRIM(x))) AS codes
    FROM persons
),
races AS (
    SELECT UPPER(TRIM(code)) AS code, MIN(description) AS description
    FROM code_values WHERE UPPER(TRIM(code_domain)) = 'RACE' GROUP BY 1
),
race AS (
    SELECT p.student_id,
           CASE WHEN p.cit = '2' THEN 'Nonresident alien'
                WHEN p.eth = '2' THEN 'Hispanic'
                WHEN COALESCE(len(list_filter(p.codes, lambda x: contains(x, 'H'))), 0) > 0 THEN 'Hispanic'
                WHEN COALESCE(len(p.codes), 0) > 1 THEN 'Two or more races'
                WHEN COALESCE(len(p.codes), 0) = 1
                THEN (SELECT r.description FROM races r WHERE r.code = p.codes[1])
                ELSE 'Unknown' END AS race_desc
    FROM person_codes p
),
first_gen AS (
    SELECT student_id, UPPER(TRIM(value)) AS first_gen
    FROM student_attributes
    WHERE entity = 'PERSON' AND attribute = 'FIRST_GEN_STUDENT' AND seq = 1
),
demographics AS (
    SELECT p.student_id, strftime(p.birth_date, '%Y%m%d') AS birth_dt, p.gender,
           r.race_desc, f.first_gen
    FROM persons p
    LEFT JOIN race r ON r.student_id = p.student_id
    LEFT JOIN first_gen f ON f.student_id = p.student_id
),
latest_app AS (
    SELECT c.term, c.student_id, a.appl_no, a.entry_term, a.county_code, a.state, a.nation_code
    FROM cohort c
    JOIN applications a
      ON a.student_id = c.student_id
     AND a.entry_term = (SELECT MAX(a2.entry_term) FROM applications a2
                          WHERE a2.student_id = c.student_id AND a2.entry_term <= c.term)
),
qualifying AS (
    SELECT student_id, term, quality_points, gpa_hours
    FROM term_grades
    WHERE UPPER(TRIM(level)) = 'UG' AND UPPER(TRIM(gpa_type)) = 'I' AND term <> '000000'
),
gpas AS (
    SELECT c.term, c.student_id,
           (SELECT CASE WHEN SUM(q.gpa_hours) <> 0 THEN CAST((200 * CAST(SUM(COALESCE(q.quality_points, 0)) * 1000 AS HUGEINT) + CAST(SUM(q.gpa_hours) * 1000 AS HUGEINT)) // (2 * CAST(SUM(q.gpa_hours) * 1000 AS HUGEINT)) AS DOUBLE) / 100 END FROM qualifying q
             WHERE q.student_id = c.student_id
               AND q.term < CAST(CAST(c.term AS INTEGER) + 100 AS VARCHAR)) AS year_one_gpa,
           (SELECT CASE WHEN SUM(q.gpa_hours) <> 0 THEN CAST((200 * CAST(SUM(COALESCE(q.quality_points, 0)) * 1000 AS HUGEINT) + CAST(SUM(q.gpa_hours) * 1000 AS HUGEINT)) // (2 * CAST(SUM(q.gpa_hours) * 1000 AS HUGEINT)) AS DOUBLE) / 100 END FROM qualifying q
             WHERE q.student_id = c.student_id
               AND q.term < CAST(CAST(c.term AS INTEGER) + 200 AS VARCHAR)) AS year_two_gpa,
           CASE WHEN EXISTS (SELECT 1 FROM qualifying q
                              WHERE q.student_id = c.student_id
                                AND q.term < CAST(CAST(c.term AS INTEGER) + 100 AS VARCHAR))
                THEN (SELECT CASE WHEN SUM(t.gpa_hours) <> 0 THEN CAST((200 * CAST(SUM(COALESCE(t.quality_points, 0)) * 1000 AS HUGEINT) + CAST(SUM(t.gpa_hours) * 1000 AS HUGEINT)) // (2 * CAST(SUM(t.gpa_hours) * 1000 AS HUGEINT)) AS DOUBLE) / 100 END FROM term_grades t
                       WHERE t.student_id = c.student_id AND UPPER(TRIM(t.level)) = 'UG')
                END AS lifetime_gpa
    FROM cohort c
)
SELECT c.term AS term_code, c.student_id, d.birth_dt, d.gender,
       CASE WHEN d.student_id IS NULL THEN 'Unknown' ELSE d.race_desc END AS race_desc, f.first_gen,
       i.index_score, i.act_score, sc.act_math, i.hs_gpa,
       h.class_rank AS hs_class_rank, h.class_size AS hs_class_size, h.percentile AS hs_percentile,
       k.v.d AS hs_name, k.v.c AS hs_city, k.v.s AS hs_state, k.v.z AS hs_zip,
       CASE WHEN l.student_id IS NULL THEN 'Unknown'
            WHEN TRIM(l.county_code) IS NULL OR TRIM(l.county_code) = ''
                 OR TRIM(l.county_code) IN ('00030', '00097', '00099', '030') THEN 'Unknown'
            ELSE (SELECT MIN(v.description) FROM code_values v
                   WHERE UPPER(TRIM(v.code_domain)) = 'COUNTY' AND UPPER(TRIM(v.code)) = TRIM(l.county_code))
            END AS home_county,
       l.state AS home_state,
       (SELECT MIN(v.description) FROM code_values v
         WHERE UPPER(TRIM(v.code_domain)) = 'NATION' AND UPPER(TRIM(v.code)) = TRIM(l.nation_code)) AS home_country,
       a.zip AS home_zip_code,
       s.status_year_one, s.status_year_two,
       g.year_one_gpa AS year_one_cum_gpa, g.lifetime_gpa AS year_two_cum_gpa
FROM cohort c
LEFT JOIN (SELECT DISTINCT student_id, index_score, act_score, hs_gpa FROM admission_index) i
       ON i.student_id = c.student_id
LEFT JOIN demographics d ON d.student_id = c.student_id
LEFT JOIN first_gen f ON f.student_id = c.student_id
LEFT JOIN scores sc ON sc.student_id = c.student_id
LEFT JOIN school_records h ON h.student_id = c.student_id
LEFT JOIN schools k ON k.code = h.school_code
LEFT JOIN latest_app l ON l.student_id = c.student_id AND l.term = c.term
LEFT JOIN addresses a ON a.student_id = c.student_id AND TRIM(a.address_type) = '00' AND a.seq = 1
LEFT JOIN status s ON s.student_id = c.student_id AND s.term = c.term
LEFT JOIN gpas g ON g.student_id = c.student_id AND g.term = c.term
