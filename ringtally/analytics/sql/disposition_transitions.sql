WITH pairs AS (
    SELECT client, disposition_id AS from_code, lead(disposition_id) OVER history AS to_code,
           epoch(lead(moment) OVER history - moment) AS wait
    FROM lead_calls
    WHERE disposition_id IS NOT NULL
    WINDOW history AS (PARTITION BY client, interaction_id ORDER BY moment, disposition_id)
)
SELECT client, from_code, to_code, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY client, from_code) AS share, avg(wait) AS mean_wait_seconds
FROM pairs
WHERE to_code IS NOT NULL
GROUP BY client, from_code, to_code
