SELECT client, disposition_id, count(*) AS calls, is_reached
FROM keyed
GROUP BY ALL
