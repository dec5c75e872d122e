WITH days AS (
    SELECT r.client, r.kind, r.report_date, report_id,
           if(count(calls) = count(*), sum(calls), NULL)::BIGINT AS calls,
           if(count(fresh_bookings) = count(*), sum(fresh_bookings), NULL)::BIGINT AS bookings
    FROM known_runs r LEFT JOIN typed_rows USING (report_id)
    WHERE r.is_latest
    GROUP BY ALL
)
SELECT d.*,
       d.bookings - max(p.bookings) FILTER (p.report_date = d.report_date - 1) AS day_change,
       d.bookings - max(p.bookings) FILTER (p.report_date = d.report_date - 7) AS week_change,
       avg(p.bookings) FILTER (p.report_date > d.report_date - 7) AS mean_bookings_7d
FROM days d
JOIN days p ON p.client = d.client AND p.kind = d.kind AND p.report_date BETWEEN d.report_date - 7 AND d.report_date
GROUP BY d.client, d.kind, d.report_date, d.report_id, d.calls, d.bookings
