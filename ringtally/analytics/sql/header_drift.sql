WITH runs AS (
    SELECT *, [coalesce(header, '') FOR header IN headers] AS shown
    FROM scraped_reports
), pairs AS (
    SELECT *, lag(report_id) OVER history AS previous_id, lag(shown) OVER history AS shown_before
    FROM runs
    WINDOW history AS (PARTITION BY client, kind ORDER BY captured_at, report_id)
)
SELECT report_id, client, kind, previous_id,
       list_sort(list_distinct([h FOR h IN shown IF NOT list_contains(shown_before, h)])) AS added,
       list_sort(list_distinct([h FOR h IN shown_before IF NOT list_contains(shown, h)])) AS removed,
       CASE WHEN len(added) > 0 AND len(removed) > 0 THEN 'replaced'
            WHEN len(added) > 0 THEN 'added'
            WHEN len(removed) > 0 THEN 'removed'
            ELSE 'rearranged' END AS drift
FROM pairs
WHERE shown <> shown_before
