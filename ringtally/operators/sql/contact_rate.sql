SELECT client, agent_key, call_date, contact_pct FROM agent_days
