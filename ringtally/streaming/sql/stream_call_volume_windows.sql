SELECT client, time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS calls, count(*) FILTER (is_contact) AS contacts,
       count(DISTINCT agent_key) AS agents
FROM timed, (VALUES (0), (15), (30), (45)) AS shifts(earlier)
GROUP BY client, window_start
