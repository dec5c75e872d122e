SELECT client, agent_key, call_date, count(*) AS calls, count(*) FILTER (is_contact) AS contacts,
       floor(100 * contacts / count(*) + 0.5)::BIGINT AS contacts_pct
FROM dated
GROUP BY client, agent_key, call_date
