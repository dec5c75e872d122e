SELECT client, interaction_id, count(DISTINCT moment) AS misses, min(moment) AS first_miss_at,
       max(moment) AS last_miss_at, last_contact_at, if(misses >= 5, 'exhausted', 'retry') AS status
FROM (SELECT *, max(moment) FILTER (is_contact) OVER (PARTITION BY client, interaction_id) AS last_contact_at
      FROM lead_calls)
WHERE coalesce(moment > last_contact_at, true)
GROUP BY client, interaction_id, last_contact_at
