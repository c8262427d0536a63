-- Most recent high-school record per student; undated first.
WITH ranked_school AS (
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
)
SELECT * FROM latest_school
