SELECT report_id, row_pos,
       [regexp_replace(header, ends, '', 'g') FOR header IN headers] AS headers,
       [regexp_replace(cell, ends, '', 'g') FOR cell IN cells] AS cells
FROM scraped_rows JOIN scraped_reports USING (report_id),
     (SELECT '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS ends)
