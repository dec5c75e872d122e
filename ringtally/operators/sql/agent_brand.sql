SELECT client, agent_key, call_date, brand FROM agent_days
