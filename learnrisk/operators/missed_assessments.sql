-- Assessments due by course day 60 that an enrolled student has not handed in by then.
SELECT DISTINCT i.id_student, i.code_module, i.code_presentation, a.id_assessment, a.assessment_type, a.weight,
       CAST(a.date AS INTEGER) AS due_date, CAST(60 - a.date AS INTEGER) AS days_overdue
FROM student_info i
JOIN assessments a ON a.code_module = i.code_module AND a.code_presentation = i.code_presentation AND a.date <= 60
WHERE NOT EXISTS (SELECT 1 FROM student_assessment s
                  WHERE s.id_student = i.id_student AND s.id_assessment = a.id_assessment AND s.date_submitted <= 60)
