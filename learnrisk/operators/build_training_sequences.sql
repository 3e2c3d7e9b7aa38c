-- Labelled students' sequences, each channel normalised by the statistics of all
-- kept sequences: (x - mean) / (std + 1e-6).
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
),
lab AS (
SELECT id_student,
       CAST(max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END) AS INTEGER)
           AS stress_label
FROM student_info
WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
GROUP BY id_student
),
kept AS (SELECT seqs.id_student, lab.stress_label, seqs.seq FROM seqs JOIN lab ON seqs.id_student = lab.id_student),
steps AS (SELECT unnest(seq) AS st FROM kept),
stats AS (
    SELECT avg(st[1]) AS m0, stddev_pop(st[1]) AS d0, avg(st[2]) AS m1, stddev_pop(st[2]) AS d1,
           avg(st[3]) AS m2, stddev_pop(st[3]) AS d2, avg(st[4]) AS m3, stddev_pop(st[4]) AS d3
    FROM steps
)
SELECT id_student, CAST(stress_label AS INTEGER) AS stress_label,
       list_transform(seq, lambda st: [(st[1] - m0) / (d0 + 1e-6), (st[2] - m1) / (d1 + 1e-6),
                                       (st[3] - m2) / (d2 + 1e-6), (st[4] - m3) / (d3 + 1e-6)]) AS seq
FROM kept, stats
