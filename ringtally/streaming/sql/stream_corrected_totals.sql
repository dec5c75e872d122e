SELECT client, call_date, lower(agent) AS agent_key, count(*) AS calls,
       count(*) FILTER (lower(primary_disposition) = 'contacts') AS contacts,
       count(DISTINCT interaction_id) FILTER (lower(primary_disposition) = 'contacts') AS unique_contacts
FROM merged_calls
WHERE call_date IS NOT NULL
GROUP BY ALL
