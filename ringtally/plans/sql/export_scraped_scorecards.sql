WITH exported AS (
    SELECT *
    FROM scraped_reports r
    WHERE len(headers) > 0
      AND coalesce((SELECT max(len(cells)) FROM scraped_rows s WHERE s.report_id = r.report_id) = len(headers), true)
    QUALIFY row_number() OVER (PARTITION BY client, kind, report_date ORDER BY captured_at DESC, report_id DESC) = 1
)
SELECT client, kind, report_date, 0 AS record_no, [coalesce(header, '') FOR header IN headers] AS fields
FROM exported
UNION ALL
SELECT client, kind, report_date, row_number() OVER (PARTITION BY report_id ORDER BY row_pos)::INT,
       [coalesce(cells[i], '') FOR i IN generate_series(1, len(headers))]
FROM exported JOIN scraped_rows USING (report_id)
