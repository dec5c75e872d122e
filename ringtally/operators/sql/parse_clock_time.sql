SELECT call_time, count(*) AS calls, call_second
FROM keyed
GROUP BY ALL
