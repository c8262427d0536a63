-- Home county, state, country and ZIP per latest application.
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
latest_app AS (
    SELECT c.term, c.student_id, a.appl_no, a.entry_term, a.county_code, a.state, a.nation_code
    FROM cohort c
    JOIN applications a
      ON a.student_id = c.student_id
     AND a.entry_term = (SELECT MAX(a2.entry_term) FROM applications a2
                          WHERE a2.student_id = c.student_id AND a2.entry_term <= c.term)
)
SELECT l.term, l.student_id, l.appl_no,
       CASE WHEN TRIM(l.county_code) IS NULL OR TRIM(l.county_code) = ''
                 OR TRIM(l.county_code) IN ('00030', '00097', '00099', '030') THEN 'Unknown'
            ELSE (SELECT MIN(v.description) FROM code_values v
                   WHERE UPPER(TRIM(v.code_domain)) = 'COUNTY'
                     AND UPPER(TRIM(v.code)) = TRIM(l.county_code)) END AS home_county,
       l.state AS home_state,
       (SELECT MIN(v.description) FROM code_values v
         WHERE UPPER(TRIM(v.code_domain)) = 'NATION'
           AND UPPER(TRIM(v.code)) = TRIM(l.nation_code)) AS home_country,
       h.zip AS home_zip
FROM latest_app l
LEFT JOIN addresses h
  ON h.student_id = l.student_id AND TRIM(h.address_type) = '00' AND h.seq = 1
