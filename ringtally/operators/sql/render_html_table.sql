WITH shown AS (
    SELECT report_id, NULL AS row_pos, 'th' AS tag, headers AS texts
    FROM scraped_reports
    UNION ALL
    SELECT report_id, row_pos, 'td', list_resize(cells, greatest(len(cells), len(headers)))
    FROM scraped_rows JOIN scraped_reports USING (report_id)
), marked AS (
    SELECT *,
           [replace(replace(replace(coalesce(t, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') FOR t IN texts] AS safe,
           concat('<tr>', array_to_string([format('<{0}>{1}</{0}>', tag, t) FOR t IN safe], ''), '</tr>') AS markup
    FROM shown
)
SELECT report_id,
       concat('<table><thead>', any_value(markup) FILTER (tag = 'th'), '</thead><tbody>',
              string_agg(markup, '' ORDER BY row_pos) FILTER (tag = 'td'), '</tbody></table>') AS html,
       replace(replace(replace(html,
           '<table>', '<table style="width:100%; border-collapse: collapse; text-align: center;">'),
           '<th>', '<th style="background-color: #A3C1DA; color: black; text-align: center; padding: 8px; border: 1px solid black;">'),
           '<td>', '<td style="background-color: #FFFFFF; text-align: center; padding: 8px; border: 1px solid black;">'
       ) AS styled_html
FROM marked
GROUP BY report_id
