-- Per-student assessment features: submissions left-joined to due days,
-- scored rows numbered 0..m-1 in submission_id order.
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
