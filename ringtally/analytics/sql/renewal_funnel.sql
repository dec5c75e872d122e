WITH sound_runs AS (
    SELECT report_id
    FROM known_runs JOIN run_totals USING (report_id)
    WHERE kind = 'insurance' AND data_avail IS NOT NULL AND longest_row = len(headers)
      AND list_contains(headers, 'creName') AND all_readable AND calls <> 0
    QUALIFY row_number() OVER (PARTITION BY client, report_date ORDER BY captured_at DESC, report_id DESC) = 1
),
events AS (
    SELECT 'lead' AS origin, client, lower(agent) AS agent_key, assigned_at::DATE AS day
    FROM interactions
    WHERE assigned_at IS NOT NULL
    UNION ALL BY NAME
    SELECT 'call' AS origin, client, agent_key, call_date AS day, interaction_id, is_contact
    FROM dated
    UNION ALL BY NAME
    SELECT 'report' AS origin, client, lower(agent) AS agent_key, report_date AS day,
           fresh_bookings, cancelled, rescheduled
    FROM typed_rows SEMI JOIN sound_runs USING (report_id)
),
marked AS (
    SELECT *, bool_or(origin = 'report') OVER (PARTITION BY client, agent_key, day) AS is_reported
    FROM events
)
SELECT client, agent_key, date_trunc('week', day)::DATE AS week_start,
       count(*) FILTER (origin = 'lead') AS assigned,
       count(*) FILTER (origin = 'call') AS calls,
       count(DISTINCT interaction_id) AS leads_called,
       count(DISTINCT interaction_id) FILTER (is_contact) AS leads_contacted,
       count(DISTINCT day) FILTER (origin = 'report') AS reported_days,
       sum(fresh_bookings)::BIGINT AS bookings,
       sum(cancelled)::BIGINT AS cancelled,
       sum(rescheduled)::BIGINT AS rescheduled,
       CASE WHEN sum(fresh_bookings) > sum(cancelled)
            THEN count(*) FILTER (origin = 'call' AND is_reported) / (sum(fresh_bookings) - sum(cancelled))
       END AS calls_per_booking
FROM marked
GROUP BY client, agent_key, week_start
