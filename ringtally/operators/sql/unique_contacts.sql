SELECT client, agent_key, call_date, unique_contacts FROM agent_days
