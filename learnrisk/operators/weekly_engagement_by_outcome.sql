-- Enrolments, active enrolments and clicks per course run, week and at-risk label.
WITH enrolment AS (
    SELECT DISTINCT id_student, code_module, code_presentation,
           CAST(final_result IN ('Fail', 'Withdrawn') AS INTEGER) AS stress_label
    FROM student_info
    WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
),
counted AS (
    SELECT e.*, l.sum_click, CAST(least(52, greatest(0, floor(l.date / 7))) AS INTEGER) AS week_num
    FROM (SELECT DISTINCT * FROM student_vle) l
    JOIN enrolment e USING (id_student, code_module, code_presentation)
),
weeks AS (SELECT DISTINCT code_module, code_presentation, week_num FROM counted),
sizes AS (
    SELECT code_module, code_presentation, stress_label, count(*) AS n_students
    FROM enrolment GROUP BY ALL
),
sums AS (
    SELECT code_module, code_presentation, week_num, stress_label,
           count(DISTINCT id_student) AS n_active, sum(sum_click) AS total_clicks
    FROM counted GROUP BY ALL
)
SELECT code_module, code_presentation, week_num, stress_label, n_students,
       coalesce(n_active, 0) AS n_active, CAST(coalesce(total_clicks, 0) AS BIGINT) AS total_clicks,
       coalesce(n_active, 0) / n_students AS active_share,
       coalesce(total_clicks, 0) / n_students AS clicks_per_student
FROM weeks JOIN sizes USING (code_module, code_presentation)
LEFT JOIN sums USING (code_module, code_presentation, week_num, stress_label)
