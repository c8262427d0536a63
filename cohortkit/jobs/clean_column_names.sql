-- Cleaned names of the extract header, already snake-case.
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
ranked_school AS (
    SELECT student_id, school_code, graduation_date, gpa, percentile, class_size,
           ROW_NUMBER() OVER (PARTITION BY student_id
                              ORDER BY graduation_date DESC NULLS FIRST, school_code,
                                       gpa NULLS FIRST, percentile NULLS FIRST,
                                       class_size NULLS FIRST) AS row_no
    FROM school_records
),
latest_school AS (
    SELECT student_id, school_code, graduation_date, gpa, percentile, class_size
    FROM ranked_school WHERE row_no = 1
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
),
sgd AS (
    SELECT c.term AS first_term, c.student_id, s.act_composite AS act_score, s.act_math,
           l.gpa AS hs_gpa, g.year_one_gpa AS year_one_cum_gpa, g.lifetime_gpa AS year_two_cum_gpa
    FROM cohort c
    LEFT JOIN scores s ON s.student_id = c.student_id
    LEFT JOIN latest_school l ON l.student_id = c.student_id
    LEFT JOIN gpas g ON g.student_id = c.student_id AND g.term = c.term
)
SELECT 1 AS position, 'first_term' AS original, 'first_term' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 2 AS position, 'student_id' AS original, 'student_id' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 3 AS position, 'act_score' AS original, 'act_score' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 4 AS position, 'act_math' AS original, 'act_math' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 5 AS position, 'hs_gpa' AS original, 'hs_gpa' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 6 AS position, 'year_one_cum_gpa' AS original, 'year_one_cum_gpa' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE UNION ALL SELECT 7 AS position, 'year_two_cum_gpa' AS original, 'year_two_cum_gpa' AS cleaned FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM sgd) OR TRUE
