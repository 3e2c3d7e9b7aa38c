-- Students per label, their percentage and the total.
WITH l AS (
    SELECT id_student,
           max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END) AS stress_label
    FROM student_info
    WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
    GROUP BY id_student
)
SELECT CAST(stress_label AS INTEGER) AS stress_label,
       count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM l GROUP BY stress_label
