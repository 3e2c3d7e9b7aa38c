SELECT r.request_id, r.received_at, a."processedAt",
       (epoch_us(a."processedAt") - epoch_us(r.received_at)) / 1000.0 AS latency_ms
FROM (SELECT request_id, min(received_at) AS received_at FROM score_requests GROUP BY 1) r
LEFT JOIN (SELECT request_id, min("processedAt") AS "processedAt" FROM response_log GROUP BY 1) a
  ON a.request_id = r.request_id
