-- Row count and distinct students of each learning table, and the number of
-- distinct enrolled students.
SELECT 'student_info' AS table_name, count(*) AS n_rows, count(DISTINCT id_student) AS n_students
FROM student_info
UNION ALL SELECT 'student_vle', count(*), count(DISTINCT id_student) FROM student_vle
UNION ALL SELECT 'vle', count(*), CAST(NULL AS BIGINT) FROM vle
UNION ALL SELECT 'student_assessment', count(*), count(DISTINCT id_student) FROM student_assessment
UNION ALL SELECT 'assessments', count(*), CAST(NULL AS BIGINT) FROM assessments
UNION ALL SELECT 'students', count(DISTINCT id_student), count(DISTINCT id_student) FROM student_info
