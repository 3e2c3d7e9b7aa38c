-- The 10 largest absolute attributions of each latest prediction.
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
e AS (
    SELECT model_version, id_student, a.feature AS feature, a.shap AS shap
    FROM lp, unnest(attributions) AS u(a)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY model_version, id_student
                                 ORDER BY abs(shap) DESC NULLS LAST, feature) AS rank
    FROM e
)
SELECT model_version, id_student, CAST(rank AS INTEGER) AS rank, feature, shap,
       CASE WHEN shap > 0 THEN 'Increases Risk' ELSE 'Decreases Risk' END AS direction
FROM r WHERE rank <= 10
