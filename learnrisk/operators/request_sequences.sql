-- Last 30 log entries of each valid request, ordered by (date, pos), left-padded.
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
s AS (
    SELECT request_id,
           list([sumClick::DOUBLE, (((date % 7) + 7) % 7)::DOUBLE,
                 least(52, greatest(0, floor(date / 7)))::DOUBLE,
                 (CASE coalesce(activityType, 'resource') WHEN 'resource' THEN 0 WHEN 'quiz' THEN 1
                WHEN 'forumng' THEN 2 WHEN 'homepage' THEN 3 WHEN 'oucontent' THEN 4
                WHEN 'subpage' THEN 5 WHEN 'dataplus' THEN 6 ELSE 0 END)::DOUBLE] ORDER BY date, pos) AS steps
    FROM logs GROUP BY request_id
)
SELECT request_id, CAST(least(30, len(steps)) AS INTEGER) AS n_steps,
       list_concat(list_transform(range(30 - least(30, len(steps))), lambda x: [0.0, 0.0, 0.0, 0.0]),
                   list_slice(steps, greatest(1, len(steps) - 29), len(steps))) AS seq
FROM s
