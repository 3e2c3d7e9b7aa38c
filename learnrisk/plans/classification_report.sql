-- Per-class precision, recall, F1 and support with accuracy and averages at 0.5.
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
c AS (
    SELECT model_version,
           count(*) FILTER (WHERE p >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE p >= 0.5 AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE p < 0.5 AND label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE p < 0.5 AND label <> 1)::DOUBLE AS tn
    FROM lp GROUP BY model_version
),
k AS (
    SELECT model_version,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
           CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f0,
           tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n, (tp + tn) / (tp + fp + fn + tn) AS acc
    FROM c
)
SELECT model_version, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k
UNION ALL SELECT model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM k
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM k
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT) FROM k
