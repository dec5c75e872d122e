SELECT client, agent_key, call_date, total_calls FROM agent_days
