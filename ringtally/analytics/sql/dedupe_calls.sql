SELECT *, count(*) OVER (PARTITION BY client, call_id) AS copies
FROM calls
WHERE call_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY client, call_id
    ORDER BY recorded_at DESC, agent DESC NULLS LAST, call_date DESC NULLS LAST, call_time DESC NULLS LAST,
             dial_status DESC NULLS LAST, primary_disposition DESC NULLS LAST, interaction_id DESC NULLS LAST,
             disposition_id DESC NULLS LAST, model DESC NULLS LAST)
UNION ALL
SELECT *, count(*)
FROM calls
WHERE call_id IS NULL
GROUP BY ALL
