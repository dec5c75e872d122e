SELECT client, interaction_id, count(*) AS attempts, count(*) FILTER (is_contact) AS contacts,
       count(DISTINCT agent_key) AS agents, min(moment) AS first_attempt_at, max(moment) AS last_attempt_at,
       first_contact_at, sum((moment < first_contact_at)::INT)::BIGINT AS attempts_before_contact,
       first(disposition_id ORDER BY moment DESC, disposition_id DESC NULLS LAST) AS last_code
FROM lead_calls
GROUP BY client, interaction_id, first_contact_at
