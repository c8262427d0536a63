-- Rows, distinct rows and repeats per term.
WITH per_row AS (SELECT term, COUNT(*) AS n FROM registrations GROUP BY student_id, term, crn, campus, level, status, activity_ts)
SELECT term, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated
FROM per_row GROUP BY term
