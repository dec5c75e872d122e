WITH used AS (
    SELECT client, agent_key, disposition_id AS code, count(*) AS n
    FROM keyed
    WHERE agent IS NOT NULL AND disposition_id IS NOT NULL
    GROUP BY ALL
), every_code AS (
    SELECT client, a.agent_key, code,
           sum(if(u.agent_key = a.agent_key, n, 0)) AS own, sum(if(u.agent_key <> a.agent_key, n, 0)) AS rest
    FROM (SELECT DISTINCT client, agent_key FROM used) a JOIN used u USING (client)
    GROUP BY ALL
), compared AS (
    SELECT *, abs(own / sum(own) OVER agent - rest / nullif(sum(rest) OVER agent, 0)) AS gap
    FROM every_code
    WINDOW agent AS (PARTITION BY client, agent_key)
)
SELECT client, agent_key, sum(own)::BIGINT AS calls,
       sum(if(code = 6, own, 0))::BIGINT AS code_6, sum(if(code = 7, own, 0))::BIGINT AS code_7,
       sum(if(code = 8, own, 0))::BIGINT AS code_8, sum(if(code = 9, own, 0))::BIGINT AS code_9,
       sum(if(code = 10, own, 0))::BIGINT AS code_10, sum(if(code = 43, own, 0))::BIGINT AS code_43,
       sum(if(code IN (6, 7, 8, 9, 10, 43), 0, own))::BIGINT AS reached,
       first(code ORDER BY own DESC, code) AS top_code, sum(gap) / 2 AS mix_distance
FROM compared
GROUP BY client, agent_key
