WITH starts AS (
    SELECT client, agent_key, call_date, min(call_second) AS start
    FROM timed
    WHERE agent IS NOT NULL
    GROUP BY ALL
), careers AS (
    SELECT client, agent_key, min(call_date) AS first_day, max(call_date) AS last_day, count(*) AS active_days,
           list(start ORDER BY start)[(count(*) + 1) // 2] AS usual_start
    FROM starts
    GROUP BY ALL
), roll_call AS (
    SELECT *, count(start) OVER (PARTITION BY client, agent_key ORDER BY call_date) AS stretch
    FROM careers
    JOIN (SELECT DISTINCT client, call_date FROM starts) USING (client)
    LEFT JOIN starts USING (client, agent_key, call_date)
    WHERE call_date BETWEEN first_day AND last_day
)
SELECT client, agent_key, first_day, last_day, active_days, count(*) - count(start) AS absent_days,
       max(absence) AS longest_absence, usual_start, count(*) FILTER (start > usual_start + 3600) AS late_starts
FROM (SELECT *, count(*) OVER (PARTITION BY client, agent_key, stretch) - 1 AS absence FROM roll_call)
GROUP BY ALL
