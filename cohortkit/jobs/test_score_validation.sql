-- Quarantined test sittings with a reason.
WITH t AS (SELECT student_id, test_code, score FROM test_scores)
SELECT student_id, test_code, score,
       CASE WHEN score IS NULL THEN 'null'
            WHEN TRIM(score) = '' THEN 'empty'
            ELSE 'not_numeric' END AS reason
FROM t
WHERE score IS NULL OR NOT regexp_full_match(TRIM(score), '[0-9]+')
