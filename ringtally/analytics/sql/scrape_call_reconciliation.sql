WITH page AS (
    SELECT report_id, agent_key, if(count(calls) = count(*), sum(calls), NULL)::BIGINT AS page_calls
    FROM typed_rows
    WHERE kind = 'insurance' AND agent_key IS NOT NULL
    GROUP BY ALL
), logged AS (
    SELECT report_id, agent_key, count(*) AS n
    FROM scraped_reports r
    JOIN keyed c ON c.client = r.client AND call_date = report_date AND recorded_at <= captured_at
    WHERE kind = 'insurance' AND agent <> ''
    GROUP BY ALL
)
SELECT report_id, agent_key, page_calls, coalesce(n, 0) AS log_calls, page_calls - log_calls AS difference,
       CASE WHEN page.report_id IS NULL THEN 'log_only'
            WHEN page_calls IS NULL THEN 'bad_metric'
            WHEN difference = 0 THEN 'match'
            WHEN log_calls = 0 THEN 'page_only'
            ELSE 'mismatch' END AS status
FROM page FULL JOIN logged USING (report_id, agent_key)
