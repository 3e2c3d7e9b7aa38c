-- Every log row joined to the distinct (site, type) pairs of its site.
SELECT l.log_id, l.id_student, l.id_site, l.date, l.sum_click, s.activity_type
FROM student_vle l
LEFT JOIN (SELECT DISTINCT id_site, activity_type FROM vle) s ON l.id_site = s.id_site
