-- Profile codes of valid requests with serving defaults, and entry counts.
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
v AS (SELECT r.* FROM r JOIN reasons USING (request_id) WHERE len(reasons.reasons) = 0)
SELECT request_id, coalesce(gender, 1) AS gender, coalesce(ageBand, 1) AS age_band,
       coalesce(highestEducation, 1) AS highest_education,
       coalesce(numPrevAttempts, 0) AS num_of_prev_attempts,
       coalesce(studiedCredits, 60) AS studied_credits, coalesce(disability, 0) AS disability,
       CAST(len(VLELogs) AS INTEGER) AS n_logs, CAST(coalesce(len(assessments), 0) AS INTEGER) AS n_assessments
FROM v
