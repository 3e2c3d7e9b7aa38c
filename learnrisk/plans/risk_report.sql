-- Served-style record at each prediction's own threshold with its top ten attributions.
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
    SELECT model_version, id_student, a.feature AS feature, a.shap AS shap,
           row_number() OVER (PARTITION BY model_version, id_student
                              ORDER BY abs(a.shap) DESC NULLS LAST, a.feature) AS rank
    FROM lp, unnest(attributions) AS u(a)
),
t AS (
    SELECT model_version, id_student,
           list({'feature': feature, 'shap': shap,
                 'direction': CASE WHEN shap > 0 THEN 'Increases Risk' ELSE 'Decreases Risk' END}
                ORDER BY rank) AS top_features
    FROM e WHERE rank <= 10 GROUP BY model_version, id_student
)
SELECT lp.model_version, lp.id_student, round_even(p, 4) AS stress_prob,
       CASE WHEN p >= served_threshold THEN 'High Risk' ELSE 'Low Risk' END AS risk_label,
       CASE WHEN abs(p - served_threshold) > 0.30::DOUBLE THEN 'High'
            WHEN abs(p - served_threshold) > 0.15::DOUBLE THEN 'Medium' ELSE 'Low' END AS confidence,
       t.top_features
FROM lp LEFT JOIN t ON lp.model_version = t.model_version AND lp.id_student = t.id_student
