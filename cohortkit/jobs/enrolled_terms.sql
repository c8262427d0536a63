-- Distinct (term, student) pairs with a qualifying undergraduate registration.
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
)
SELECT term, student_id FROM enrolled
