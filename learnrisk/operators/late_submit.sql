-- Share of all submission rows handed in after a known due day.
SELECT s.id_student,
       avg(CASE WHEN x.date IS NOT NULL AND s.date_submitted > x.date THEN 1.0 ELSE 0.0 END)
           AS late_submit
FROM student_assessment s LEFT JOIN assessments x ON s.id_assessment = x.id_assessment
GROUP BY s.id_student
