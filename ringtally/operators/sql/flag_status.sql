SELECT dial_status, primary_disposition, count(*) AS calls, is_initiated, is_contact
FROM keyed
GROUP BY ALL
