-- The 37 model features of each valid request, from its own entries, with the
-- same row-level formulas as the training features.
WITH r AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
        FROM score_requests) q
    WHERE rn = 1
),
reasons AS (
    SELECT request_id, list_filter([
        CASE WHEN studentId IS NULL THEN 'missing_student_id' END,
        CASE WHEN VLELogs IS NULL THEN 'missing_logs' END,
        CASE WHEN VLELogs IS NOT NULL AND len(VLELogs) < 5 THEN 'too_few_logs' END,
        CASE WHEN len(list_filter(VLELogs, lambda x: x.date IS NULL)) > 0 THEN 'log_date_missing' END,
        CASE WHEN len(list_filter(VLELogs, lambda x: x.sumClick IS NULL)) > 0 THEN 'log_clicks_missing' END,
        CASE WHEN len(list_filter(VLELogs, lambda x: x.sumClick < 0)) > 0 THEN 'negative_clicks' END,
        CASE WHEN len(list_filter(assessments, lambda x: x.score IS NULL)) > 0 THEN 'score_missing' END,
        CASE WHEN len(list_filter(assessments, lambda x: x.score < 0 OR x.score > 100)) > 0
             THEN 'score_out_of_range' END,
        CASE WHEN len(list_filter(assessments, lambda x: x.dateSubmitted IS NULL)) > 0
             THEN 'date_submitted_missing' END,
        CASE WHEN gender NOT BETWEEN 0 AND 1 THEN 'gender_out_of_range' END,
        CASE WHEN ageBand NOT BETWEEN 0 AND 2 THEN 'age_band_out_of_range' END,
        CASE WHEN highestEducation NOT BETWEEN 0 AND 3 THEN 'education_out_of_range' END,
        CASE WHEN numPrevAttempts < 0 THEN 'prev_attempts_negative' END,
        CASE WHEN studiedCredits < 0 THEN 'credits_negative' END,
        CASE WHEN disability NOT BETWEEN 0 AND 1 THEN 'disability_out_of_range' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM r
),
v AS (SELECT r.* FROM r JOIN reasons USING (request_id) WHERE len(reasons.reasons) = 0),
logs AS (
    SELECT request_id, studentId, i - 1 AS pos, VLELogs[i].date AS date, VLELogs[i].sumClick AS sumClick,
           VLELogs[i].activityType AS activityType
    FROM (SELECT *, unnest(range(1, len(VLELogs) + 1)) AS i FROM v) q
),
act AS (
WITH e AS (
    SELECT pos AS log_id, request_id AS id_student, date, sumClick AS sum_click,
           coalesce(activityType, 'resource') AS activity_type
    FROM logs
),
o AS (
    SELECT id_student, date, log_id, sum_click, activity_type,
           row_number() OVER (PARTITION BY id_student ORDER BY date, log_id) - 1 AS pos,
           date - lag(date) OVER (PARTITION BY id_student ORDER BY date, log_id) AS gap,
           min(date) OVER (PARTITION BY id_student) AS first_d,
           max(date) OVER (PARTITION BY id_student) AS last_d
    FROM e
),
base AS (
    SELECT id_student,
           sum(sum_click) AS total_clicks,
           avg(sum_click) AS mean_clicks,
           stddev_pop(sum_click) AS std_clicks,
           max(sum_click) AS max_clicks,
           min(sum_click) AS min_clicks,
           count(*) AS n_sessions,
           coalesce(avg(gap), 0) AS mean_gap,
           CASE WHEN count(gap) >= 2 THEN stddev_pop(gap) ELSE 0 END AS std_gap,
           coalesce(max(gap), 0) AS max_gap,
           min(date) AS first_access,
           max(date) AS last_access,
           sum(CASE WHEN date <= first_d + (last_d - first_d + 1) / 2.0 THEN sum_click ELSE 0 END)
               AS early_clicks,
           CASE WHEN count(*) > 2 THEN regr_slope(sum_click, pos) ELSE 0 END AS click_slope,
           count(DISTINCT activity_type) AS n_activity_types,
           avg(CASE WHEN activity_type = 'quiz' THEN 1.0 ELSE 0.0 END) AS quiz_ratio,
           avg(CASE WHEN activity_type = 'forumng' THEN 1.0 ELSE 0.0 END) AS forum_ratio,
           avg(CASE WHEN sum_click <= 1 THEN 1.0 ELSE 0.0 END) AS abandon_rate
    FROM o
    GROUP BY id_student
),
ent AS (
    SELECT id_student, -sum(p * log2(p + 1e-10)) AS activity_entropy
    FROM (SELECT id_student, activity_type,
                 count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY id_student) AS p
          FROM e WHERE activity_type IS NOT NULL
          GROUP BY id_student, activity_type) t
    GROUP BY id_student
),
vol AS (
    SELECT id_student, avg(sd) AS rolling_vol_7d
    FROM (SELECT id_student, floor((date - first_d) / 7) AS b,
                 stddev_pop(sum_click) AS sd, count(*) AS c
          FROM o GROUP BY 1, 2) t
    WHERE c >= 2
    GROUP BY id_student
)
SELECT b.id_student,
       CAST(total_clicks AS BIGINT) AS total_clicks,
       mean_clicks, std_clicks,
       CAST(max_clicks AS INTEGER) AS max_clicks,
       CAST(min_clicks AS INTEGER) AS min_clicks,
       CAST(n_sessions AS BIGINT) AS n_sessions,
       CAST(mean_gap AS DOUBLE) AS mean_gap,
       CAST(std_gap AS DOUBLE) AS std_gap,
       CAST(max_gap AS INTEGER) AS max_gap,
       max_gap / (mean_gap + 1e-6) AS engagement_cliff,
       first_access, last_access,
       CAST(last_access - first_access + 1 AS INTEGER) AS active_span,
       n_sessions / (last_access - first_access + 1 + 1e-6) AS activity_rate,
       (early_clicks - (total_clicks - early_clicks)) / (early_clicks + 1e-6) AS late_drop,
       CAST(click_slope AS DOUBLE) AS click_slope,
       std_clicks / (mean_clicks + 1e-6) AS cv_clicks,
       CAST(n_activity_types AS BIGINT) AS n_activity_types,
       coalesce(activity_entropy, 0) + 0.0 AS activity_entropy,
       quiz_ratio, forum_ratio, abandon_rate,
       coalesce(rolling_vol_7d, 0) AS rolling_vol_7d
FROM base b
LEFT JOIN ent USING (id_student)
LEFT JOIN vol USING (id_student)
),
asm AS (
WITH a AS (
    SELECT request_id AS id_student, i - 1 AS submission_id, assessments[i].dateSubmitted AS date_submitted,
           assessments[i].score AS score, assessments[i].dueDate AS due_date
    FROM (SELECT *, unnest(range(1, len(assessments) + 1)) AS i FROM v) q
),
n AS (
    SELECT *, CASE WHEN score IS NOT NULL THEN
              count(score) OVER (PARTITION BY id_student ORDER BY submission_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS x
    FROM a
)
SELECT id_student,
       avg(score) AS mean_score,
       stddev_pop(score) AS std_score,
       min(score) AS min_score,
       max(score) AS max_score,
       CAST(count(score) AS BIGINT) AS n_submitted,
       count(CASE WHEN score < 40 THEN 1 END)::DOUBLE / count(score) AS fail_rate,
       CASE WHEN count(score) > 2 THEN regr_slope(score, x) ELSE 0 END AS score_slope,
       avg(CASE WHEN due_date IS NOT NULL AND date_submitted > due_date THEN 1.0 ELSE 0.0 END)
           AS late_submit
FROM n
GROUP BY id_student
HAVING count(score) > 0
)
SELECT v.request_id,
       CAST(act.total_clicks AS DOUBLE) AS total_clicks,
       CAST(act.mean_clicks AS DOUBLE) AS mean_clicks,
       CAST(act.std_clicks AS DOUBLE) AS std_clicks,
       CAST(act.max_clicks AS DOUBLE) AS max_clicks,
       CAST(act.min_clicks AS DOUBLE) AS min_clicks,
       CAST(act.n_sessions AS DOUBLE) AS n_sessions,
       CAST(act.mean_gap AS DOUBLE) AS mean_gap,
       CAST(act.std_gap AS DOUBLE) AS std_gap,
       CAST(act.max_gap AS DOUBLE) AS max_gap,
       CAST(act.engagement_cliff AS DOUBLE) AS engagement_cliff,
       CAST(act.first_access AS DOUBLE) AS first_access,
       CAST(act.last_access AS DOUBLE) AS last_access,
       CAST(act.active_span AS DOUBLE) AS active_span,
       CAST(act.activity_rate AS DOUBLE) AS activity_rate,
       CAST(act.late_drop AS DOUBLE) AS late_drop,
       CAST(act.click_slope AS DOUBLE) AS click_slope,
       CAST(act.cv_clicks AS DOUBLE) AS cv_clicks,
       CAST(act.n_activity_types AS DOUBLE) AS n_activity_types,
       CAST(act.activity_entropy AS DOUBLE) AS activity_entropy,
       CAST(act.quiz_ratio AS DOUBLE) AS quiz_ratio,
       CAST(act.forum_ratio AS DOUBLE) AS forum_ratio,
       CAST(act.abandon_rate AS DOUBLE) AS abandon_rate,
       CAST(act.rolling_vol_7d AS DOUBLE) AS rolling_vol_7d,
       coalesce(CAST(asm.mean_score AS DOUBLE), 0.0) AS mean_score,
       coalesce(CAST(asm.std_score AS DOUBLE), 0.0) AS std_score,
       coalesce(CAST(asm.min_score AS DOUBLE), 0.0) AS min_score,
       coalesce(CAST(asm.max_score AS DOUBLE), 0.0) AS max_score,
       coalesce(CAST(asm.n_submitted AS DOUBLE), 0.0) AS n_submitted,
       coalesce(CAST(asm.fail_rate AS DOUBLE), 0.0) AS fail_rate,
       coalesce(CAST(asm.score_slope AS DOUBLE), 0.0) AS score_slope,
       coalesce(CAST(asm.late_submit AS DOUBLE), 0.0) AS late_submit,
       CAST(coalesce(gender, 1) AS DOUBLE) AS gender, CAST(coalesce(ageBand, 1) AS DOUBLE) AS age_band,
       CAST(coalesce(highestEducation, 1) AS DOUBLE) AS highest_education,
       CAST(coalesce(numPrevAttempts, 0) AS DOUBLE) AS num_of_prev_attempts,
       CAST(coalesce(studiedCredits, 60) AS DOUBLE) AS studied_credits,
       CAST(coalesce(disability, 0) AS DOUBLE) AS disability
FROM v LEFT JOIN act ON v.request_id = act.id_student LEFT JOIN asm ON v.request_id = asm.id_student
