-- Sorted bar-separated race codes per person.
WITH codes AS (SELECT student_id, list_filter(race_codes, lambda x: x IS NOT NULL) AS c FROM persons)
SELECT student_id,
       CASE WHEN COALESCE(len(c), 0) > 0
            THEN array_to_string(list_sort(list_transform(c, lambda x: TRIM(x))), '|') END AS race_list,
       CAST(COALESCE(len(c), 0) AS INTEGER) AS code_count
FROM codes
