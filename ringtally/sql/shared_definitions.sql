-- Definitions that the specifications in the other sql folders build on.
WITH RECURSIVE
keyed AS (
    SELECT *,
           lower(agent) AS agent_key,
           coalesce(lower(dial_status) = 'initiated', false) AS is_initiated,
           coalesce(lower(primary_disposition) = 'contacts', false) AS is_contact,
           coalesce(disposition_id NOT IN (6, 7, 8, 9, 10, 43), false) AS is_reached,
           CASE WHEN regexp_full_match(call_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN string_split(call_time, ':')::INT[] END AS clock,
           CASE WHEN clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
                THEN clock[1] * 3600 + clock[2] * 60 + clock[3] END AS call_second
    FROM calls
),
dated AS (
    SELECT *,
           date_trunc('week', call_date)::DATE AS week_start,
           date_trunc('month', call_date)::DATE AS month_start
    FROM keyed
    WHERE call_date IS NOT NULL
),
timed AS (
    SELECT *, call_second // 3600 AS call_hour, call_date + to_seconds(call_second) AS moment
    FROM dated
    WHERE call_second IS NOT NULL
),
lead_calls AS (
    SELECT *, min(moment) FILTER (is_contact) OVER (PARTITION BY client, interaction_id) AS first_contact_at
    FROM timed
    WHERE interaction_id IS NOT NULL
),
branded AS (
    SELECT *, (SELECT min(brand) FROM brand_model b WHERE lower(b.model) = lower(dated.model)) AS brand
    FROM dated
),
joined AS (
    SELECT keyed.*, brand
    FROM keyed LEFT JOIN brand_model ON lower(keyed.model) = lower(brand_model.model)
),
agent_days AS (
    SELECT client, agent_key, call_date,
           min(agent) AS agent,
           min(brand) AS brand,
           min(call_second) AS first_second,
           max(call_second) AS last_second,
           min(call_time) AS least_time_text,
           first(call_second ORDER BY call_time NULLS LAST) AS sort_second,
           count(*) AS total_calls,
           count(*) FILTER (is_initiated) AS initiated_calls,
           count(DISTINCT interaction_id) FILTER (is_contact) AS unique_contacts,
           count(*) FILTER (is_contact) AS contacts,
           floor(100 * count(*) FILTER (is_reached) / nullif(count(call_id), 0) + 0.5)::BIGINT AS contact_pct
    FROM joined
    WHERE call_date IS NOT NULL
    GROUP BY client, agent_key, call_date
),
scorecard AS (
    SELECT client, call_date AS report_date,
           row_number() OVER (PARTITION BY client, call_date
                              ORDER BY sort_second NULLS FIRST, agent NULLS FIRST)::INT AS position,
           brand, agent,
           strftime(call_date + to_seconds(first_second), '%I:%M %p') AS first_call_time,
           strftime(call_date + to_seconds(last_second), '%I:%M %p') AS last_call_time,
           total_calls, initiated_calls, unique_contacts, contacts,
           contact_pct || '%' AS contact_pct
    FROM agent_days
),
deciding_changes AS (
    SELECT *
    FROM call_changes
    WHERE call_id IS NOT NULL AND lower(op) IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY client, call_id ORDER BY change_id DESC) = 1
),
merged_calls AS (
    SELECT *, 'base' AS origin
    FROM calls ANTI JOIN deciding_changes USING (client, call_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at), changed_at AS recorded_at, 'change' AS origin
    FROM deciding_changes
    WHERE lower(op) <> 'delete'
),
known_runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY client, kind, report_date
                              ORDER BY captured_at DESC, report_id DESC) = 1 AS is_latest
    FROM scraped_reports
    WHERE kind IN ('insurance', 'booking')
),
bound_rows AS (
    SELECT *,
           cells[list_position(headers, 'creName')] AS agent,
           nullif(lower(agent), '') AS agent_key,
           ['Calls', 'Contacts', if(kind = 'insurance', 'Fresh Appt', 'FreshBookings'), 'Cancel', 'Re-Appt'] AS wanted,
           [cells[list_position(headers, header)] FOR header IN wanted] AS texts,
           [if(regexp_full_match(cell, ' *[+-]?[0-9]+ *'), try_cast(cell AS BIGINT), NULL) FOR cell IN texts] AS numbers,
           numbers[1] AS calls, numbers[2] AS contacts, numbers[3] AS fresh_bookings,
           numbers[4] AS cancelled, numbers[5] AS rescheduled
    FROM scraped_rows JOIN scraped_reports USING (report_id)
),
typed_rows AS (
    SELECT bound_rows.*, is_latest,
           list_filter(['calls', 'contacts', 'fresh_bookings', 'cancelled', 'rescheduled'],
                       lambda metric, i: list_contains(bound_rows.headers, wanted[i]) AND numbers[i] IS NULL) AS failed
    FROM bound_rows JOIN known_runs USING (report_id)
),
run_totals AS (
    SELECT report_id, count(agent) AS agents,
           sum(calls)::BIGINT AS calls, sum(contacts)::BIGINT AS contacts,
           sum(fresh_bookings)::BIGINT AS fresh_bookings,
           sum(cancelled)::BIGINT AS cancelled, sum(rescheduled)::BIGINT AS rescheduled,
           bool_and(list_count(numbers) = 5) AS all_readable,
           max(len(cells)) AS longest_row,
           round_even(sum(calls) / nullif(count(agent), 0), 0)::BIGINT AS calls_per_agent,
           round_even(sum(contacts) / nullif(sum(calls), 0) * 100, 0)::BIGINT AS contacts_pct
    FROM typed_rows
    GROUP BY report_id
),
boards AS (
    SELECT *,
           row_number() OVER (PARTITION BY report_id, board
                              ORDER BY direction * fresh_bookings, row_pos)::INT AS position
    FROM typed_rows, (VALUES ('top', -1), ('bottom', 1)) AS sides(board, direction)
    WHERE fresh_bookings IS NOT NULL
    QUALIFY position <= 10
),
booked_rows AS (
    SELECT *
    FROM typed_rows
    WHERE is_latest AND agent_key IS NOT NULL AND fresh_bookings IS NOT NULL
)
