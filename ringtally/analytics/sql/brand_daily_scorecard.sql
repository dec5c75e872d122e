SELECT client, call_date, brand, count(DISTINCT agent_key) AS agents, count(*) AS calls,
       count(*) FILTER (is_initiated) AS initiated_calls, count(*) FILTER (is_contact) AS contacts,
       count(DISTINCT interaction_id) FILTER (is_contact) AS unique_contacts,
       floor(100 * count(*) FILTER (is_reached) / nullif(count(call_id), 0) + 0.5)::BIGINT AS contact_pct
FROM branded
GROUP BY client, call_date, brand
