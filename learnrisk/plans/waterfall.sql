-- Twelve cumulative steps per extreme case: 11 largest attributions, then the rest.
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
h AS (SELECT model_version, 'HighRisk' AS tag,
             row_number() OVER (PARTITION BY model_version ORDER BY p DESC, id_student) AS rank,
             id_student FROM lp),
l AS (SELECT model_version, 'LowRisk' AS tag,
             row_number() OVER (PARTITION BY model_version ORDER BY p ASC, id_student) AS rank,
             id_student FROM lp),
x AS (SELECT * FROM h WHERE rank <= 3 UNION ALL SELECT * FROM l WHERE rank <= 3),
e AS (
    SELECT x.model_version, x.tag, x.rank, lp.base_value, a.feature AS feature, a.shap AS shap,
           row_number() OVER (PARTITION BY x.model_version, x.tag, x.rank
                              ORDER BY abs(a.shap) DESC NULLS LAST, a.feature) AS pos
    FROM x JOIN lp ON x.model_version = lp.model_version AND x.id_student = lp.id_student,
         unnest(lp.attributions) AS u(a)
),
s AS (
    SELECT model_version, tag, rank, pos, feature, shap, base_value FROM e WHERE pos <= 11
    UNION ALL
    SELECT model_version, tag, rank, 12, CAST(count(*) AS VARCHAR) || ' other features',
           coalesce(sum(shap), 0), any_value(base_value)
    FROM e WHERE pos > 11 GROUP BY model_version, tag, rank
)
SELECT model_version, tag, CAST(rank AS INTEGER) AS rank, CAST(pos AS INTEGER) AS position,
       feature, shap, base_value,
       base_value + sum(shap) OVER (PARTITION BY model_version, tag, rank ORDER BY pos) AS cumulative
FROM s
