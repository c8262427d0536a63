-- Holdout sensitivity (recall of L), specificity (recall of S) and AUC of the index-score fit.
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
train AS (SELECT index_score AS x, label AS y FROM split WHERE split = 'train'),
newton AS (
    SELECT it, b0, b1 FROM (
        WITH RECURSIVE steps(it, b0, b1) AS (
            SELECT 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
            UNION ALL
            SELECT it + 1,
                   b0 + (i11 * u0 - i01 * u1) / (i00 * i11 - i01 * i01),
                   b1 + (i00 * u1 - i01 * u0) / (i00 * i11 - i01 * i01)
            FROM (
                SELECT s.it, s.b0, s.b1,
                       SUM(t.y - 1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) AS u0,
                       SUM((t.y - 1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * t.x) AS u1,
                       SUM((1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * (1 - 1 / (1 + EXP(-(s.b0 + s.b1 * t.x))))) AS i00,
                       SUM((1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * (1 - 1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * t.x) AS i01,
                       SUM((1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * (1 - 1 / (1 + EXP(-(s.b0 + s.b1 * t.x)))) * t.x * t.x) AS i11
                FROM steps s CROSS JOIN train t
                WHERE s.it < 25
                GROUP BY s.it, s.b0, s.b1
            ) g
        )
        SELECT * FROM steps
    ) all_steps
    WHERE it = 25
),
predicted AS (
    SELECT s.term, s.student_id, s.outcome, s.label,
           1 / (1 + EXP(-(n.b0 + n.b1 * s.index_score))) AS p_s
    FROM split s CROSS JOIN newton n
    WHERE s.split = 'test'
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       COUNT(CASE WHEN outcome = 'L' AND p_s < 0.5 THEN 1 END) / NULLIF(COUNT(CASE WHEN outcome = 'L' THEN 1 END), 0) AS sensitivity,
       COUNT(CASE WHEN outcome = 'S' AND p_s >= 0.5 THEN 1 END) / NULLIF(COUNT(CASE WHEN outcome = 'S' THEN 1 END), 0) AS specificity,
       (SELECT SUM(CASE WHEN a.p_s > b.p_s THEN 1.0 WHEN a.p_s = b.p_s THEN 0.5 ELSE 0.0 END) / COUNT(*)
          FROM predicted a JOIN predicted b ON a.outcome = 'S' AND b.outcome = 'L') AS auc
FROM predicted
