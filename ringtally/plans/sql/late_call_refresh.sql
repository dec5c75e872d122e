WITH published AS (
    SELECT client, call_date, agent_key, count(*) AS calls_before,
           count(*) FILTER (is_contact) AS contacts_before,
           count(DISTINCT interaction_id) FILTER (is_contact) AS unique_before
    FROM joined
    WHERE recorded_at < TIMESTAMP '2024-02-10'
    GROUP BY ALL
)
SELECT d.client, d.call_date AS report_date, d.agent_key, calls_before, contacts_before, unique_before,
       total_calls AS calls_after, contacts AS contacts_after, unique_contacts AS unique_after
FROM agent_days d
SEMI JOIN (FROM calls WHERE recorded_at >= TIMESTAMP '2024-02-10') USING (client, call_date)
LEFT JOIN published p
       ON p.client = d.client AND p.call_date = d.call_date AND p.agent_key IS NOT DISTINCT FROM d.agent_key
