SELECT client, lower(agent) AS agent_key, report_date AS call_date, first_call_time, last_call_time FROM scorecard
