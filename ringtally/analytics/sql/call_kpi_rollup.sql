SELECT grouping(client, brand, month_start)::INT AS level, client, brand, month_start,
       count(*) AS calls, count(*) FILTER (is_contact) AS contacts,
       count(DISTINCT (client, agent_key)) FILTER (agent IS NOT NULL) AS agents,
       count(DISTINCT (client, interaction_id)) FILTER (is_contact AND interaction_id IS NOT NULL) AS unique_contacts
FROM branded
GROUP BY CUBE (client, brand, month_start)
HAVING count(*) > 0
