WITH pairs AS (
    SELECT report_id,
           lag(report_id) OVER (PARTITION BY client, kind, report_date ORDER BY captured_at, report_id) AS previous_id
    FROM scraped_reports
    QUALIFY previous_id IS NOT NULL
)
SELECT p.report_id, agent_key, previous_id,
       (sum(calls) FILTER (r.report_id = previous_id))::BIGINT AS calls_before,
       (sum(calls) FILTER (r.report_id = p.report_id))::BIGINT AS calls_after,
       CASE WHEN calls_before IS NULL THEN 'appeared'
            WHEN calls_after IS NULL THEN 'vanished'
            WHEN calls_after > calls_before THEN 'rose'
            ELSE 'fell' END AS movement
FROM pairs p JOIN bound_rows r ON r.report_id IN (p.report_id, previous_id)
WHERE agent_key IS NOT NULL AND calls IS NOT NULL
GROUP BY p.report_id, agent_key, previous_id
HAVING calls_before IS DISTINCT FROM calls_after
