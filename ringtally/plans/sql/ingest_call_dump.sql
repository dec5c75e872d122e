WITH fields AS (
    SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f
    FROM call_dump
), classified AS (
    SELECT *,
           CASE WHEN line = '' THEN 'blank'
                WHEN f[1] = 'call_id' THEN 'header'
                WHEN len(f) <> 9 THEN 'field_count'
                WHEN list_bool_or([NOT regexp_full_match(n, '[+-]?[0-9]+') OR try_cast(n AS BIGINT) IS NULL
                                   FOR n IN [f[1], f[7], f[8]] IF n IS NOT NULL])
                  OR (f[8] IS NOT NULL AND try_cast(f[8] AS INT) IS NULL) THEN 'bad_number'
                WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR f[3] < '0001'
                  OR (f[3] IS NOT NULL AND try_cast(f[3] AS DATE) IS NULL) THEN 'bad_date'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS v
    FROM fields
)
SELECT line_id, client, status, v[1]::BIGINT AS call_id, v[2] AS agent, v[3]::DATE AS call_date, v[4] AS call_time,
       v[5] AS dial_status, v[6] AS primary_disposition, v[7]::BIGINT AS interaction_id,
       v[8]::INT AS disposition_id, v[9] AS model
FROM classified
