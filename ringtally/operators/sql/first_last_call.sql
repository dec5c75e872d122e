SELECT client, agent_key, call_date, first_second, last_second FROM agent_days
