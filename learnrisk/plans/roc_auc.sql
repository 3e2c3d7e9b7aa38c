-- Share of (positive, negative) pairs ranked correctly, ties counting one half.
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
pairs AS (
    SELECT a.model_version,
           avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
    FROM lp a JOIN lp b ON a.model_version = b.model_version AND a.label = 1 AND b.label <> 1
    GROUP BY a.model_version
),
tot AS (
    SELECT model_version, count(*) FILTER (WHERE label = 1) AS n_pos,
           count(*) FILTER (WHERE label <> 1) AS n_neg
    FROM lp GROUP BY model_version
)
SELECT tot.model_version, pairs.auc, n_pos, n_neg
FROM tot LEFT JOIN pairs ON tot.model_version = pairs.model_version
