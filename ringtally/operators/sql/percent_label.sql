SELECT client, agent_key, call_date, contact_pct, contact_pct || '%' AS label FROM agent_days
