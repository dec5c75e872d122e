SELECT i.interaction_id, i.client, assigned_at, min(moment) AS first_call_at,
       (epoch_us(first_call_at) - epoch_us(assigned_at)) // 1000000 AS wait_seconds,
       if(first_call_at IS NULL, 'not_called', 'called') AS status
FROM interactions i
LEFT JOIN timed c
       ON c.client = i.client AND c.interaction_id = i.interaction_id
      AND moment >= assigned_at AND moment < assigned_at + INTERVAL 24 HOURS
WHERE assigned_at IS NOT NULL
GROUP BY i.interaction_id, i.client, assigned_at
