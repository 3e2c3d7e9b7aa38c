-- Log entries of each distinct request (earliest delivery) with their list position.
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
SELECT request_id, studentId, CAST(pos AS INTEGER) AS pos, date, sumClick, activityType FROM logs
