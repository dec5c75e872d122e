WITH RECURSIVE descent AS (
    SELECT client, interaction_id, interaction_id AS root_id, 0 AS depth,
           if(replaces_id IS NULL, 'complete', 'broken') AS status
    FROM interactions i
    WHERE NOT EXISTS (FROM interactions p WHERE p.client = i.client AND p.interaction_id = i.replaces_id)
    UNION ALL
    SELECT i.client, i.interaction_id, root_id, depth + 1, status
    FROM descent p JOIN interactions i ON p.client = i.client AND p.interaction_id = i.replaces_id
)
SELECT interaction_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size,
       coalesce(status, 'loop') AS status
FROM interactions LEFT JOIN descent USING (interaction_id)
