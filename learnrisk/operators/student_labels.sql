-- One label per student: at risk if any mapped enrolment is.
SELECT id_student,
       CAST(max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END) AS INTEGER)
           AS stress_label
FROM student_info
WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
GROUP BY id_student
