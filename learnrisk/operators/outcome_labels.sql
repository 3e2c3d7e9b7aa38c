-- Binary at-risk label per enrolment row with a mapped final result.
SELECT id_student, code_module, code_presentation, final_result,
       CAST(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS INTEGER)
           AS stress_label
FROM student_info
WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
