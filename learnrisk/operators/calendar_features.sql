-- Week number (clipped to 0..52) and non-negative day of week per distinct log row.
SELECT DISTINCT log_id, id_student, date,
       CAST(least(52, greatest(0, floor(date / 7))) AS INTEGER) AS week_num,
       CAST(((date % 7) + 7) % 7 AS INTEGER) AS day_of_week
FROM student_vle
