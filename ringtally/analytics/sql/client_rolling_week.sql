SELECT d.client, end_date, count(call_date) AS calls, count(*) FILTER (is_contact) AS contacts,
       count(DISTINCT agent_key) AS agents, count(DISTINCT interaction_id) FILTER (is_contact) AS unique_contacts,
       contacts / nullif(count(call_date), 0) AS contact_share
FROM (SELECT client, unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE AS end_date
      FROM dated
      GROUP BY client) d
LEFT JOIN dated c ON c.client = d.client AND call_date BETWEEN end_date - 6 AND end_date
GROUP BY d.client, end_date
