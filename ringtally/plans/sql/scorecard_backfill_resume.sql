SELECT client, report_date, count(*) AS agents,
       sum(total_calls)::BIGINT AS total_calls, sum(contacts)::BIGINT AS contacts,
       if(report_date <= DATE '2024-01-21', 1, 2) AS attempt
FROM scorecard
GROUP BY client, report_date
