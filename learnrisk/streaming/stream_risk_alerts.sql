WITH once AS (
  SELECT DISTINCT prediction_id, model_version, id_student, scored_at, stress_prob,
         stress_prob >= risk_threshold AS high
  FROM prediction_log WHERE stress_prob IS NOT NULL),
placed AS (
  SELECT *, lag(high) OVER w AS high_before, lag(stress_prob) OVER w AS previous_prob
  FROM once WINDOW w AS (PARTITION BY model_version, id_student ORDER BY scored_at, prediction_id))
SELECT prediction_id, model_version, id_student, scored_at, stress_prob, previous_prob
FROM placed WHERE high AND NOT coalesce(high_before, false)
