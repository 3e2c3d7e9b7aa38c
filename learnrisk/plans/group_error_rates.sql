-- How often groups of students are flagged, at the threshold served with each prediction.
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
groups AS (
    SELECT DISTINCT id_student, attribute, coalesce(value, 'nan') AS group_value
    FROM (SELECT id_student, unnest(['gender', 'age_band', 'highest_education', 'imd_band', 'region', 'disability']) AS attribute,
                 unnest([gender, age_band, highest_education, imd_band, region, disability]) AS value
          FROM student_info)
)
SELECT model_version, attribute, group_value, count(*) AS n_students,
       count(*) FILTER (label = 1) AS n_at_risk,
       count(*) FILTER (p >= served_threshold) AS n_flagged,
       count(*) FILTER (p >= served_threshold) / count(*) AS flagged_share,
       CASE WHEN count(*) FILTER (label = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (p >= served_threshold AND label = 1) / count(*) FILTER (label = 1) END AS true_positive_rate,
       CASE WHEN count(*) FILTER (label = 0) = 0 THEN 0.0
            ELSE count(*) FILTER (p >= served_threshold AND label = 0) / count(*) FILTER (label = 0) END AS false_positive_rate
FROM lp JOIN groups USING (id_student)
GROUP BY model_version, attribute, group_value
