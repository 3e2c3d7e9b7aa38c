-- Every submission with its assessment's due day.
SELECT s.submission_id, s.id_student, s.id_assessment, s.date_submitted, s.score,
       x.date AS due_date
FROM student_assessment s LEFT JOIN assessments x ON s.id_assessment = x.id_assessment
