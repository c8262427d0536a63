-- Highest numeric ACT composite and math scores per student.
WITH scores AS (
    SELECT student_id,
           MAX(CASE WHEN code = 'A05' THEN value END) AS act_composite,
           MAX(CASE WHEN code IN ('A02', 'A02N') THEN value END) AS act_math
    FROM (SELECT student_id, UPPER(TRIM(test_code)) AS code,
                 CASE WHEN regexp_full_match(TRIM(score), '[0-9]+')
                      THEN TRY_CAST(TRIM(score) AS DOUBLE) END AS value
            FROM test_scores) s
    WHERE code IN ('A05', 'A02', 'A02N')
    GROUP BY student_id
)
SELECT * FROM scores
