SELECT d.client, d.agent_key, d.call_date, count(*) AS mtd_calls, count(*) FILTER (is_contact) AS mtd_contacts,
       count(DISTINCT interaction_id) FILTER (is_contact) AS mtd_unique_contacts,
       mtd_unique_contacts - count(DISTINCT interaction_id) FILTER (is_contact AND c.call_date < d.call_date)
           AS new_contacts
FROM (SELECT DISTINCT client, agent_key, month_start, call_date FROM dated) d
JOIN dated c
  ON c.client = d.client AND c.agent_key IS NOT DISTINCT FROM d.agent_key
 AND c.call_date BETWEEN d.month_start AND d.call_date
GROUP BY d.client, d.agent_key, d.call_date
