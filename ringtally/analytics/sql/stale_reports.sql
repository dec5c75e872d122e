SELECT report_id, client, kind, report_date, first_value(report_id) OVER alike AS original_id,
       (report_date - first_value(report_date) OVER alike)::INT AS age_days, row_count
FROM scraped_reports
JOIN (SELECT report_id, list(cells ORDER BY row_pos) AS content, count(*) AS row_count
      FROM scraped_rows
      GROUP BY report_id) USING (report_id)
WINDOW alike AS (PARTITION BY client, kind, headers, content ORDER BY report_date, captured_at, report_id)
QUALIFY age_days > 0
