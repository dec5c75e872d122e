WITH workloads AS (
    SELECT client, week_start, count(*) AS workload
    FROM dated
    WHERE agent IS NOT NULL
    GROUP BY client, week_start, agent_key, call_date
)
SELECT client, week_start, count(*) AS agent_days, quantile_cont(workload, 0.25) AS p25,
       quantile_cont(workload, 0.5) AS p50, quantile_cont(workload, 0.75) AS p75,
       (SELECT quantile_cont(workload, 0.5) FROM workloads n WHERE n.week_start = w.week_start) AS network_p50,
       rank() OVER (PARTITION BY week_start ORDER BY p50 DESC) AS client_rank
FROM workloads w
GROUP BY client, week_start
