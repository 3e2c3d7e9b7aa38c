-- Accuracy, precision, recall, F1 and MCC at 0.5 and at the Youden threshold,
-- with ROC AUC (pairwise) and Brier score, per model version.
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
),
yt AS (
    SELECT model_version, p AS t FROM (
        SELECT model_version, p,
               row_number() OVER (PARTITION BY model_version
                                  ORDER BY CAST(tp AS HUGEINT) * n_neg - CAST(fp AS HUGEINT) * n_pos DESC,
                                           p DESC) AS pick
        FROM cum) q WHERE pick = 1
),
th AS (
    SELECT model_version, 'default' AS threshold_kind, 0.5::DOUBLE AS threshold FROM yt
    UNION ALL SELECT model_version, 'youden', t FROM yt
),
c AS (
    SELECT th.model_version, threshold_kind, threshold,
           count(*) FILTER (WHERE p >= threshold AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE p >= threshold AND label <> 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE p < threshold AND label = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE p < threshold AND label <> 1)::DOUBLE AS tn
    FROM th JOIN lp ON th.model_version = lp.model_version
    GROUP BY th.model_version, threshold_kind, threshold
),
auc AS (
    SELECT a.model_version,
           avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
    FROM lp a JOIN lp b ON a.model_version = b.model_version AND a.label = 1 AND b.label <> 1
    GROUP BY a.model_version
),
br AS (SELECT model_version, avg((p - label) * (p - label)) AS brier FROM lp GROUP BY model_version)
SELECT c.model_version, threshold_kind, threshold,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       auc.auc, br.brier
FROM c LEFT JOIN auc ON c.model_version = auc.model_version
       LEFT JOIN br ON c.model_version = br.model_version
