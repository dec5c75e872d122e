WITH classified AS (
    SELECT *,
           (agent, call_time, dial_status, primary_disposition, interaction_id, disposition_id, model) AS content,
           count(DISTINCT content) OVER (PARTITION BY client, call_date, call_id) AS versions,
           EXISTS (FROM interactions i WHERE i.client = k.client AND i.interaction_id = k.interaction_id) AS is_known
    FROM keyed k
)
SELECT client, call_date, count(*) AS row_count,
       count(*) - count(DISTINCT (call_id, content, recorded_at)) AS exact_repeats,
       count(*) FILTER (call_id IS NULL) AS null_call_ids,
       count(DISTINCT call_id) FILTER (versions > 1) AS conflicting_ids,
       count(*) FILTER (agent IS NULL OR regexp_full_match(agent, ' *')) AS blank_agents,
       count(*) FILTER (call_second IS NULL) AS bad_times,
       count(*) FILTER (disposition_id IS NULL) AS null_codes,
       count(*) FILTER (coalesce(lower(primary_disposition), '') NOT IN ('contacts', 'noncontacts')) AS odd_labels,
       count(interaction_id) FILTER (NOT is_known) AS unknown_leads
FROM classified
GROUP BY client, call_date
