WITH runs AS (
    SELECT client, kind, report_date FROM report_pages
    UNION
    SELECT client, kind, report_date FROM scraped_reports
), missed AS (
    SELECT client, kind,
           unnest(generate_series(min(report_date), (SELECT max(report_date) FROM runs), INTERVAL 1 DAY))::DATE AS day
    FROM runs
    GROUP BY client, kind
    EXCEPT
    FROM runs
), gaps AS (
    SELECT client, kind, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY client, kind ORDER BY day)::INT AS stretch FROM missed)
    GROUP BY client, kind, stretch
)
SELECT *, gap_end = (SELECT max(report_date) FROM runs) AS ongoing,
       (SELECT count(*) FROM calls c WHERE c.client = gaps.client AND call_date BETWEEN gap_start AND gap_end)
           AS logged_calls
FROM gaps
