-- Per version and score: the largest, over lower scores a, of the least mean label from a to any b above.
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
points AS (
    SELECT model_version, p, count(*) AS n, sum(label) AS n_at_risk FROM lp GROUP BY ALL
),
sums AS (
    SELECT *, sum(n) OVER w AS cum_n, sum(n_at_risk) OVER w AS cum_risk
    FROM points WINDOW w AS (PARTITION BY model_version ORDER BY p)
),
means AS (
    SELECT a.model_version, a.p AS a, b.p AS b,
           (b.cum_risk - a.cum_risk + a.n_at_risk) / (b.cum_n - a.cum_n + a.n) AS mean
    FROM sums a JOIN sums b ON a.model_version = b.model_version AND a.p <= b.p
),
least AS (
    SELECT model_version, a, b AS p, min(mean) OVER (PARTITION BY model_version, a ORDER BY b DESC) AS mean FROM means
)
SELECT model_version, p, any_value(n) AS n, CAST(any_value(n_at_risk) AS BIGINT) AS n_at_risk, max(mean) AS calibrated_p
FROM least JOIN points USING (model_version, p)
GROUP BY model_version, p
