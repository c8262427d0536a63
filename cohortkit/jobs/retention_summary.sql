-- Outcome counts per entry fall.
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
)
SELECT term,
       CAST(COUNT(*) AS BIGINT) AS students,
       CAST(SUM(CASE WHEN status_year_one = 'Graduated' THEN 1 ELSE 0 END) AS BIGINT) AS graduated_year_one,
       CAST(SUM(CASE WHEN status_year_one = 'Retained' THEN 1 ELSE 0 END) AS BIGINT) AS retained_year_one,
       CAST(SUM(CASE WHEN status_year_one = 'Did not retain' THEN 1 ELSE 0 END) AS BIGINT) AS left_year_one,
       CAST(SUM(CASE WHEN status_year_two = 'Graduated' THEN 1 ELSE 0 END) AS BIGINT) AS graduated_year_two,
       CAST(SUM(CASE WHEN status_year_two = 'Retained' THEN 1 ELSE 0 END) AS BIGINT) AS retained_year_two,
       CAST(SUM(CASE WHEN status_year_two = 'Did not retain' THEN 1 ELSE 0 END) AS BIGINT) AS left_year_two
FROM status
GROUP BY term
