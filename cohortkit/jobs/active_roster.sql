-- Active students per roster fall.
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
)
SELECT * FROM roster
