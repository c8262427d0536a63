-- Demographic feature row per person.
WITH person_codes AS (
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
SELECT * FROM demographics
