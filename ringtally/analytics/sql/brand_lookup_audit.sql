SELECT model_key, count(client) AS calls, count(DISTINCT client) AS client_count,
       count(*) - count(client) AS lookup_rows, list_sort(list_distinct(list(brand))) AS brands,
       count(client) * greatest(lookup_rows - 1, 0) AS extra_rows,
       CASE WHEN lookup_rows = 0 THEN 'unlisted'
            WHEN len(brands) > 1 THEN 'conflict'
            WHEN lookup_rows > 1 THEN 'repeated'
            WHEN len(brands) = 0 THEN 'no_brand'
            WHEN count(client) = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM (SELECT lower(model) AS model_key, client FROM calls
      UNION ALL BY NAME
      SELECT lower(model) AS model_key, brand FROM brand_model)
WHERE model_key IS NOT NULL
GROUP BY model_key
