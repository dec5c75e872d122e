SELECT client, agent_key, call_date, initiated_calls, contacts FROM agent_days
