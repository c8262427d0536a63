-- Persistence rates by entry fall, race category and first-generation flag.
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
)
SELECT s.term, CASE WHEN d.student_id IS NULL THEN 'Unknown' ELSE d.race_desc END AS race_desc, f.first_gen,
       CAST(COUNT(*) AS BIGINT) AS students,
       CAST(COUNT(CASE WHEN s.status_year_one IN ('Retained', 'Graduated') THEN 1 END) AS BIGINT) AS persisted_year_one,
       CAST(COUNT(CASE WHEN s.status_year_two IN ('Retained', 'Graduated') THEN 1 END) AS BIGINT) AS persisted_year_two,
       COUNT(CASE WHEN s.status_year_one IN ('Retained', 'Graduated') THEN 1 END) / COUNT(*) AS rate_year_one,
       COUNT(CASE WHEN s.status_year_two IN ('Retained', 'Graduated') THEN 1 END) / COUNT(*) AS rate_year_two
FROM status s LEFT JOIN demographics d ON d.student_id = s.student_id
LEFT JOIN first_gen f ON f.student_id = s.student_id
GROUP BY 1, 2, 3
