-- Six numeric profile features per enrolment row, categorical columns coded
-- by their 0-based rank in the sorted vocabulary (null as 'nan').
WITH v AS (
    SELECT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM student_info
    UNION SELECT 'age_band', coalesce(age_band, 'nan') FROM student_info
    UNION SELECT 'highest_education', coalesce(highest_education, 'nan') FROM student_info
    UNION SELECT 'disability', coalesce(disability, 'nan') FROM student_info
),
c AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1
                AS INTEGER) AS code
    FROM v
)
SELECT s.id_student, g.code AS gender, a.code AS age_band, h.code AS highest_education,
       s.num_of_prev_attempts, s.studied_credits, d.code AS disability
FROM student_info s
JOIN c g ON g.column_name = 'gender' AND g.value = coalesce(s.gender, 'nan')
JOIN c a ON a.column_name = 'age_band' AND a.value = coalesce(s.age_band, 'nan')
JOIN c h ON h.column_name = 'highest_education' AND h.value = coalesce(s.highest_education, 'nan')
JOIN c d ON d.column_name = 'disability' AND d.value = coalesce(s.disability, 'nan')
