-- Labelled feature rows: labels left-joined to activity, assessment and
-- profile features (one row per enrolment row), nulls filled by the exact
-- interpolated median of each column over all rows.
WITH lab AS (
SELECT id_student,
       CAST(max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END) AS INTEGER)
           AS stress_label
FROM student_info
WHERE final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
GROUP BY id_student
),
act AS (
WITH e AS (
    SELECT l.log_id, l.id_student, l.id_site, l.date, l.sum_click, s.activity_type
    FROM student_vle l
    LEFT JOIN (SELECT DISTINCT id_site, activity_type FROM vle) s ON l.id_site = s.id_site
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
    SELECT s.submission_id, s.id_student, s.date_submitted, s.score, x.date AS due_date
    FROM student_assessment s LEFT JOIN assessments x ON s.id_assessment = x.id_assessment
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
),
prof AS (
WITH v AS (
    SELECT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM student_info
    UNION SELECT 'age_band', coalesce(age_band, 'nan') FROM student_info
    UNION SELECT 'highest_education', coalesce(highest_education, 'nan') FROM student_info
    UNION SELECT 'disability', coalesce(disability, 'nan') FROM student_info
),
c AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1
                AS INTEGER) AS code
    FROM v
)
SELECT s.id_student, g.code AS gender, a.code AS age_band, h.code AS highest_education,
       s.num_of_prev_attempts, s.studied_credits, d.code AS disability
FROM student_info s
JOIN c g ON g.column_name = 'gender' AND g.value = coalesce(s.gender, 'nan')
JOIN c a ON a.column_name = 'age_band' AND a.value = coalesce(s.age_band, 'nan')
JOIN c h ON h.column_name = 'highest_education' AND h.value = coalesce(s.highest_education, 'nan')
JOIN c d ON d.column_name = 'disability' AND d.value = coalesce(s.disability, 'nan')
),
m AS (
SELECT lab.id_student, CAST(lab.stress_label AS INTEGER) AS stress_label,
       CAST(total_clicks AS DOUBLE) AS total_clicks,
       CAST(mean_clicks AS DOUBLE) AS mean_clicks,
       CAST(std_clicks AS DOUBLE) AS std_clicks,
       CAST(max_clicks AS DOUBLE) AS max_clicks,
       CAST(min_clicks AS DOUBLE) AS min_clicks,
       CAST(n_sessions AS DOUBLE) AS n_sessions,
       CAST(mean_gap AS DOUBLE) AS mean_gap,
       CAST(std_gap AS DOUBLE) AS std_gap,
       CAST(max_gap AS DOUBLE) AS max_gap,
       CAST(engagement_cliff AS DOUBLE) AS engagement_cliff,
       CAST(first_access AS DOUBLE) AS first_access,
       CAST(last_access AS DOUBLE) AS last_access,
       CAST(active_span AS DOUBLE) AS active_span,
       CAST(activity_rate AS DOUBLE) AS activity_rate,
       CAST(late_drop AS DOUBLE) AS late_drop,
       CAST(click_slope AS DOUBLE) AS click_slope,
       CAST(cv_clicks AS DOUBLE) AS cv_clicks,
       CAST(n_activity_types AS DOUBLE) AS n_activity_types,
       CAST(activity_entropy AS DOUBLE) AS activity_entropy,
       CAST(quiz_ratio AS DOUBLE) AS quiz_ratio,
       CAST(forum_ratio AS DOUBLE) AS forum_ratio,
       CAST(abandon_rate AS DOUBLE) AS abandon_rate,
       CAST(rolling_vol_7d AS DOUBLE) AS rolling_vol_7d,
       CAST(mean_score AS DOUBLE) AS mean_score,
       CAST(std_score AS DOUBLE) AS std_score,
       CAST(min_score AS DOUBLE) AS min_score,
       CAST(max_score AS DOUBLE) AS max_score,
       CAST(n_submitted AS DOUBLE) AS n_submitted,
       CAST(fail_rate AS DOUBLE) AS fail_rate,
       CAST(score_slope AS DOUBLE) AS score_slope,
       CAST(late_submit AS DOUBLE) AS late_submit,
       CAST(gender AS DOUBLE) AS gender,
       CAST(age_band AS DOUBLE) AS age_band,
       CAST(highest_education AS DOUBLE) AS highest_education,
       CAST(num_of_prev_attempts AS DOUBLE) AS num_of_prev_attempts,
       CAST(studied_credits AS DOUBLE) AS studied_credits,
       CAST(disability AS DOUBLE) AS disability
FROM lab
LEFT JOIN act ON lab.id_student = act.id_student
LEFT JOIN asm ON lab.id_student = asm.id_student
LEFT JOIN prof ON lab.id_student = prof.id_student
)
SELECT id_student, stress_label,
       coalesce(total_clicks, (SELECT median(total_clicks) FROM m)) AS total_clicks,
       coalesce(mean_clicks, (SELECT median(mean_clicks) FROM m)) AS mean_clicks,
       coalesce(std_clicks, (SELECT median(std_clicks) FROM m)) AS std_clicks,
       coalesce(max_clicks, (SELECT median(max_clicks) FROM m)) AS max_clicks,
       coalesce(min_clicks, (SELECT median(min_clicks) FROM m)) AS min_clicks,
       coalesce(n_sessions, (SELECT median(n_sessions) FROM m)) AS n_sessions,
       coalesce(mean_gap, (SELECT median(mean_gap) FROM m)) AS mean_gap,
       coalesce(std_gap, (SELECT median(std_gap) FROM m)) AS std_gap,
       coalesce(max_gap, (SELECT median(max_gap) FROM m)) AS max_gap,
       coalesce(engagement_cliff, (SELECT median(engagement_cliff) FROM m)) AS engagement_cliff,
       coalesce(first_access, (SELECT median(first_access) FROM m)) AS first_access,
       coalesce(last_access, (SELECT median(last_access) FROM m)) AS last_access,
       coalesce(active_span, (SELECT median(active_span) FROM m)) AS active_span,
       coalesce(activity_rate, (SELECT median(activity_rate) FROM m)) AS activity_rate,
       coalesce(late_drop, (SELECT median(late_drop) FROM m)) AS late_drop,
       coalesce(click_slope, (SELECT median(click_slope) FROM m)) AS click_slope,
       coalesce(cv_clicks, (SELECT median(cv_clicks) FROM m)) AS cv_clicks,
       coalesce(n_activity_types, (SELECT median(n_activity_types) FROM m)) AS n_activity_types,
       coalesce(activity_entropy, (SELECT median(activity_entropy) FROM m)) AS activity_entropy,
       coalesce(quiz_ratio, (SELECT median(quiz_ratio) FROM m)) AS quiz_ratio,
       coalesce(forum_ratio, (SELECT median(forum_ratio) FROM m)) AS forum_ratio,
       coalesce(abandon_rate, (SELECT median(abandon_rate) FROM m)) AS abandon_rate,
       coalesce(rolling_vol_7d, (SELECT median(rolling_vol_7d) FROM m)) AS rolling_vol_7d,
       coalesce(mean_score, (SELECT median(mean_score) FROM m)) AS mean_score,
       coalesce(std_score, (SELECT median(std_score) FROM m)) AS std_score,
       coalesce(min_score, (SELECT median(min_score) FROM m)) AS min_score,
       coalesce(max_score, (SELECT median(max_score) FROM m)) AS max_score,
       coalesce(n_submitted, (SELECT median(n_submitted) FROM m)) AS n_submitted,
       coalesce(fail_rate, (SELECT median(fail_rate) FROM m)) AS fail_rate,
       coalesce(score_slope, (SELECT median(score_slope) FROM m)) AS score_slope,
       coalesce(late_submit, (SELECT median(late_submit) FROM m)) AS late_submit,
       coalesce(gender, (SELECT median(gender) FROM m)) AS gender,
       coalesce(age_band, (SELECT median(age_band) FROM m)) AS age_band,
       coalesce(highest_education, (SELECT median(highest_education) FROM m)) AS highest_education,
       coalesce(num_of_prev_attempts, (SELECT median(num_of_prev_attempts) FROM m)) AS num_of_prev_attempts,
       coalesce(studied_credits, (SELECT median(studied_credits) FROM m)) AS studied_credits,
       coalesce(disability, (SELECT median(disability) FROM m)) AS disability
FROM m
