WITH failing AS (
  SELECT 'vle' AS table_name, 'repeated' AS check_name, (SELECT count(*) FROM vle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vle)) AS n_rows
  UNION ALL SELECT 'assessments', 'repeated', (SELECT count(*) FROM assessments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessments))
  UNION ALL SELECT 'student_info', 'repeated', (SELECT count(*) FROM student_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_info))
  UNION ALL SELECT 'student_vle', 'repeated', (SELECT count(*) FROM student_vle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_vle))
  UNION ALL SELECT 'student_assessment', 'repeated',
    (SELECT count(*) FROM student_assessment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_assessment))
  UNION ALL SELECT 'vle', 'missing_type', count(*) FROM vle WHERE activity_type IS NULL
  UNION ALL SELECT 'vle', 'conflicting_type', count(*) FROM vle WHERE id_site IN (
    SELECT id_site FROM (SELECT DISTINCT id_site, activity_type FROM vle) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'student_info', 'unmapped_result', count(*) FROM student_info
    WHERE final_result IS NULL OR final_result NOT IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
  UNION ALL SELECT 'student_info', 'no_activity', count(*) FROM student_info WHERE id_student NOT IN (SELECT id_student FROM student_vle)
  UNION ALL SELECT 'student_vle', 'unknown_site', count(*) FROM student_vle WHERE id_site NOT IN (SELECT id_site FROM vle)
  UNION ALL SELECT 'student_vle', 'unknown_student', count(*) FROM student_vle WHERE id_student NOT IN (SELECT id_student FROM student_info)
  UNION ALL SELECT 'student_assessment', 'unknown_assessment', count(*) FROM student_assessment
    WHERE id_assessment NOT IN (SELECT id_assessment FROM assessments)
  UNION ALL SELECT 'student_assessment', 'unknown_student', count(*) FROM student_assessment
    WHERE id_student NOT IN (SELECT id_student FROM student_info)
  UNION ALL SELECT 'student_assessment', 'missing_score', count(*) FROM student_assessment WHERE score IS NULL
  UNION ALL SELECT 'student_assessment', 'score_out_of_range', count(*) FROM student_assessment WHERE score < 0 OR score > 100),
sizes AS (
  SELECT 'vle' AS table_name, count(*) AS size FROM vle UNION ALL SELECT 'assessments', count(*) FROM assessments
  UNION ALL SELECT 'student_info', count(*) FROM student_info UNION ALL SELECT 'student_vle', count(*) FROM student_vle
  UNION ALL SELECT 'student_assessment', count(*) FROM student_assessment)
SELECT table_name, check_name, n_rows, CASE WHEN size > 0 THEN n_rows / size ELSE 0.0 END AS share
FROM failing JOIN sizes USING (table_name)
