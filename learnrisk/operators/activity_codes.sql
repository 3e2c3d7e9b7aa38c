-- Serving activity code of each request log entry (null type is 'resource').
WITH r AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
        FROM score_requests) q
    WHERE rn = 1
),
logs AS (
    SELECT request_id, studentId, i - 1 AS pos, VLELogs[i].date AS date, VLELogs[i].sumClick AS sumClick,
           VLELogs[i].activityType AS activityType
    FROM (SELECT *, unnest(range(1, len(VLELogs) + 1)) AS i FROM r) q
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, coalesce(activityType, 'resource') AS activity_type,
       CAST(CASE coalesce(activityType, 'resource') WHEN 'resource' THEN 0 WHEN 'quiz' THEN 1
                WHEN 'forumng' THEN 2 WHEN 'homepage' THEN 3 WHEN 'oucontent' THEN 4
                WHEN 'subpage' THEN 5 WHEN 'dataplus' THEN 6 ELSE 0 END AS INTEGER) AS activity_code
FROM logs
