WITH paused AS (
    SELECT *, call_second - lag(call_second) OVER (PARTITION BY client, agent_key, call_date ORDER BY moment) AS pause
    FROM timed
    WHERE agent IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY client, agent_key, call_date ORDER BY moment) AS n
    FROM paused
)
SELECT client, agent_key, call_date, n::INT AS session_no, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS calls, count(*) FILTER (is_contact) AS contacts,
       (max(pause) FILTER (pause > 1800))::BIGINT AS break_seconds
FROM numbered
GROUP BY ALL
