-- Sorted vocabularies (null as 'nan', byte order) of the profile columns and
-- of the activity type of the enriched log.
WITH v AS (
    SELECT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM student_info
    UNION SELECT 'age_band', coalesce(age_band, 'nan') FROM student_info
    UNION SELECT 'highest_education', coalesce(highest_education, 'nan') FROM student_info
    UNION SELECT 'disability', coalesce(disability, 'nan') FROM student_info
    UNION SELECT 'activity_type', coalesce(s.activity_type, 'nan')
          FROM student_vle l
          LEFT JOIN (SELECT DISTINCT id_site, activity_type FROM vle) s ON l.id_site = s.id_site
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER)
           AS code
FROM v
