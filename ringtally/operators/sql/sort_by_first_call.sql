SELECT client, agent_key, call_date, agent, least_time_text,
       row_number() OVER (PARTITION BY client, call_date
                          ORDER BY sort_second NULLS FIRST, agent NULLS FIRST)::INT AS position
FROM agent_days
