-- Each student's last 30 log rows, ordered by (date, log_id, activity code),
-- as [clicks, day of week, week, activity code] steps, left-padded with zeros.
WITH e AS (
    SELECT l.log_id, l.id_student, l.date, l.sum_click, s.activity_type
    FROM student_vle l
    LEFT JOIN (SELECT DISTINCT id_site, activity_type FROM vle) s ON l.id_site = s.id_site
),
voc AS (
    SELECT value, row_number() OVER (ORDER BY value COLLATE "C") - 1 AS code
    FROM (SELECT DISTINCT coalesce(activity_type, 'nan') AS value FROM e) d
),
s AS (
    SELECT id_student,
           list([sum_click::DOUBLE, (((date % 7) + 7) % 7)::DOUBLE,
                 least(52, greatest(0, floor(date / 7)))::DOUBLE, voc.code::DOUBLE]
                ORDER BY date, log_id, voc.code) AS steps
    FROM e JOIN voc ON coalesce(e.activity_type, 'nan') = voc.value
    GROUP BY id_student
),
seqs AS (
    SELECT id_student, CAST(least(30, len(steps)) AS INTEGER) AS n_steps,
           list_concat(list_transform(range(30 - least(30, len(steps))), lambda x: [0.0, 0.0, 0.0, 0.0]),
                       list_slice(steps, greatest(1, len(steps) - 29), len(steps))) AS seq
    FROM s
)
SELECT * FROM seqs
