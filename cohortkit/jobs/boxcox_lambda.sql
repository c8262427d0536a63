-- Box-Cox exponent of each measure on training rows, by grid search.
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
outcome AS (
    SELECT s.term, s.student_id, SUBSTR(s.term, 1, 4) AS year,
           i.index_score, i.act_score, i.hs_gpa,
           CASE WHEN s.status_year_two IN ('Retained', 'Graduated') THEN 'S' ELSE 'L' END AS outcome,
           CASE WHEN s.status_year_two IN ('Retained', 'Graduated') THEN 1.0 ELSE 0.0 END AS label
    FROM status s
    JOIN (SELECT DISTINCT student_id, index_score, act_score, hs_gpa FROM admission_index) i
      ON i.student_id = s.student_id
    WHERE SUBSTR(s.term, 1, 4) BETWEEN '2012' AND '2018'
      AND i.index_score IS NOT NULL AND NOT isnan(i.index_score)
      AND i.act_score IS NOT NULL AND NOT isnan(i.act_score)
      AND i.hs_gpa IS NOT NULL AND NOT isnan(i.hs_gpa)
),
split AS (
    SELECT *, CASE WHEN year = '2018' THEN 'test' ELSE 'train' END AS split FROM outcome
),
measures AS (
    SELECT split, 'index_score' AS column_name, index_score AS x FROM split
    UNION ALL SELECT split, 'act_score', act_score FROM split
    UNION ALL SELECT split, 'hs_gpa', hs_gpa FROM split
),
grid AS (SELECT CAST(t AS INTEGER) AS t FROM range(-20, 21) r(t)),
stats AS (
    SELECT column_name, COUNT(x) AS n, MIN(x) AS mn, MAX(x) AS mx,
           SUM(CASE WHEN x > 0 THEN LN(x) END) AS slog,
           COUNT(DISTINCT x) AS distinct_values
    FROM measures WHERE split = 'train' GROUP BY column_name
),
likelihood AS (
    SELECT m.column_name, g.t,
           VAR_POP(CASE WHEN g.t = 0 THEN LN(m.x) ELSE (POW(m.x, g.t / 10.0) - 1) / (g.t / 10.0) END) AS v
    FROM measures m CROSS JOIN grid g
    WHERE m.split = 'train' AND m.x > 0
    GROUP BY m.column_name, g.t
),
ranked AS (
    SELECT l.column_name, l.t,
           ROW_NUMBER() OVER (PARTITION BY l.column_name
                              ORDER BY -s.n / 2.0 * LN(l.v) + (l.t / 10.0 - 1) * s.slog DESC, l.t) AS r
    FROM likelihood l JOIN stats s USING (column_name)
),
lambdas AS (
    SELECT s.column_name,
           CASE WHEN s.mn > 0 AND s.distinct_values >= 3 THEN r.t END AS t
    FROM stats s LEFT JOIN ranked r ON r.column_name = s.column_name AND r.r = 1
)
SELECT column_name, t / 10.0 AS lambda FROM lambdas
