SELECT client, lower(i.agent) AS agent_key, date_trunc('week', assigned_at)::DATE AS week_start,
       count(DISTINCT interaction_id) AS assigned,
       count(DISTINCT interaction_id) FILTER (recorded_at IS NOT NULL) AS called,
       count(DISTINCT interaction_id) FILTER (c.agent_key = lower(i.agent)) AS called_by_owner,
       count(DISTINCT interaction_id) FILTER (is_contact) AS contacted,
       count(DISTINCT interaction_id) FILTER (is_contact AND call_date <= due_date) AS contacted_by_due
FROM interactions i LEFT JOIN keyed c USING (client, interaction_id)
GROUP BY 1, 2, 3
