-- Share of rows with at most one click.
SELECT id_student, abandon_rate
FROM (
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
) f
