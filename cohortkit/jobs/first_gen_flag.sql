-- First-generation flag per student.
WITH first_gen AS (
    SELECT student_id, UPPER(TRIM(value)) AS first_gen
    FROM student_attributes
    WHERE entity = 'PERSON' AND attribute = 'FIRST_GEN_STUDENT' AND seq = 1
)
SELECT * FROM first_gen
