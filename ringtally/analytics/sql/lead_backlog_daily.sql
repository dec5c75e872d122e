WITH leads AS (
    SELECT client, assigned_at::DATE AS assigned_on, due_date, min(call_date) AS called_on,
           min(call_date) FILTER (is_contact) AS contacted_on
    FROM interactions LEFT JOIN dated USING (client, interaction_id)
    GROUP BY client, interaction_id, assigned_at, due_date
)
SELECT d.client, report_date, count(assigned_on) AS open_leads,
       count(assigned_on) FILTER (coalesce(called_on > report_date, true)) AS untouched_leads,
       avg(report_date - assigned_on) AS mean_age_days
FROM (SELECT DISTINCT client, call_date AS report_date FROM dated) d
LEFT JOIN leads l
       ON l.client = d.client AND assigned_on <= report_date
      AND coalesce(due_date >= report_date, true) AND coalesce(contacted_on > report_date, true)
GROUP BY d.client, report_date
