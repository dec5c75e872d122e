SELECT client, interaction_id, (sum(count(*)) OVER (PARTITION BY client))::BIGINT AS client_calls,
       count(*) AS estimated_calls
FROM calls
WHERE interaction_id IS NOT NULL
GROUP BY client, interaction_id
QUALIFY estimated_calls >= 0.005 * client_calls
