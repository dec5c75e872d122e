WITH weeks AS (
    SELECT client, agent_key, week_start, count(DISTINCT call_date) AS active_days, count(*) AS calls,
           count(*) FILTER (is_contact) AS contacts,
           count(DISTINCT interaction_id) FILTER (is_contact) AS unique_contacts,
           first(call_date ORDER BY day_contacts DESC, call_date) AS best_day
    FROM (SELECT *, count(*) FILTER (is_contact) OVER (PARTITION BY client, agent_key, call_date) AS day_contacts
          FROM dated)
    GROUP BY client, agent_key, week_start
)
SELECT w.*, w.calls - p.calls AS calls_change
FROM weeks w
LEFT JOIN weeks p
       ON p.client = w.client AND p.agent_key IS NOT DISTINCT FROM w.agent_key AND p.week_start = w.week_start - 7
