WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY client, interaction_id ORDER BY moment, is_contact) AS attempt
    FROM lead_calls
), kept AS (
    FROM numbered
    QUALIFY coalesce(attempt <= min(attempt) FILTER (is_contact) OVER (PARTITION BY client, interaction_id), true)
)
SELECT client, attempt, count(*) AS leads_tried, count(*) FILTER (is_contact) AS first_contacts,
       first_contacts / leads_tried AS contact_share,
       1 - product(1 - contact_share) OVER (PARTITION BY client ORDER BY attempt) AS cumulative_reach
FROM kept
GROUP BY client, attempt
