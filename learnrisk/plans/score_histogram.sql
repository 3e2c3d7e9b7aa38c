-- Per model version and true class, 30 equal bins over the class's own score range.
WITH lab AS (
    SELECT id_student,
           max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END) AS stress_label
    FROM student_info
    WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
    GROUP BY id_student
),
lp AS (
    SELECT q.model_version, q.id_student, q.prediction_id, q.scored_at, q.stress_prob AS p,
           q.risk_threshold AS served_threshold, CAST(lab.stress_label AS INTEGER) AS label,
           q.base_value, q.attributions
    FROM (SELECT *, row_number() OVER (PARTITION BY model_version, id_student
                                       ORDER BY scored_at DESC, prediction_id DESC) AS rn
          FROM prediction_log WHERE stress_prob IS NOT NULL) q
    JOIN lab ON q.id_student = lab.id_student
    WHERE q.rn = 1
),
rng AS (
    SELECT model_version, label,
           CASE WHEN min(p) = max(p) THEN min(p) - 0.5 ELSE min(p) END AS lo,
           CASE WHEN min(p) = max(p) THEN max(p) + 0.5 ELSE max(p) END AS hi
    FROM lp GROUP BY model_version, label
),
b AS (
    SELECT lp.model_version, lp.label,
           CAST(least(29, floor((p - lo) / ((hi - lo) / 30.0))) AS INTEGER) AS bin
    FROM lp JOIN rng ON lp.model_version = rng.model_version AND lp.label = rng.label
),
cnt AS (SELECT model_version, label, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
grid AS (SELECT rng.*, g.bin FROM rng, (SELECT CAST(range AS INTEGER) AS bin FROM range(30)) g)
SELECT grid.model_version, grid.label, grid.bin,
       lo + grid.bin * ((hi - lo) / 30.0) AS lower, lo + (grid.bin + 1) * ((hi - lo) / 30.0) AS upper,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid LEFT JOIN cnt ON grid.model_version = cnt.model_version AND grid.label = cnt.label
                       AND grid.bin = cnt.bin
