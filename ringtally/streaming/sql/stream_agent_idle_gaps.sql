SELECT client, agent_key, call_date, moment AS idle_from,
       lead(moment) OVER (PARTITION BY client, agent_key, call_date ORDER BY moment) AS idle_until,
       epoch(idle_until - idle_from)::BIGINT AS idle_seconds
FROM (SELECT DISTINCT client, agent_key, call_date, moment FROM timed WHERE agent IS NOT NULL)
QUALIFY idle_seconds > 3600
