SELECT client, call_date, count(DISTINCT agent_key) AS agents, count(*) AS calls,
       round_even(count(*) / nullif(agents, 0), 0)::BIGINT AS calls_per_agent,
       count(*) FILTER (is_contact) AS contacts,
       round_even(contacts / count(*) * 100, 0)::BIGINT AS contacts_pct,
       count(*) FILTER (is_reached) AS reached,
       count(*) FILTER (is_contact AND NOT is_reached) AS label_only,
       count(*) FILTER (is_reached AND NOT is_contact) AS code_only
FROM dated
GROUP BY client, call_date
