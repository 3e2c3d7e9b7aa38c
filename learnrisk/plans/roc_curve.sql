-- FPR and TPR at every distinct score per model version, after the origin.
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
pts AS (
    SELECT model_version, p,
           count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
    FROM lp GROUP BY model_version, p
),
tot AS (
    SELECT model_version, count(*) FILTER (WHERE label = 1) AS n_pos,
           count(*) FILTER (WHERE label <> 1) AS n_neg
    FROM lp GROUP BY model_version
),
cum AS (
    SELECT pts.model_version, p,
           row_number() OVER (PARTITION BY pts.model_version ORDER BY p DESC) AS point_no,
           sum(pos) OVER (PARTITION BY pts.model_version ORDER BY p DESC) AS tp,
           sum(neg) OVER (PARTITION BY pts.model_version ORDER BY p DESC) AS fp,
           n_pos, n_neg
    FROM pts JOIN tot ON pts.model_version = tot.model_version
)
SELECT model_version, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr,
       0.0::DOUBLE AS tpr
FROM tot
UNION ALL
SELECT model_version, CAST(point_no AS INTEGER), p,
       CASE WHEN n_neg > 0 THEN fp / n_neg ELSE 0 END, CASE WHEN n_pos > 0 THEN tp / n_pos ELSE 0 END
FROM cum
