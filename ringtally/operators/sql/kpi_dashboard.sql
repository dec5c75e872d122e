WITH classified AS (
    SELECT *,
           CASE WHEN data_avail IS NULL OR longest_row <> len(headers) THEN 'bad_page'
                WHEN NOT list_has_all(headers, ['creName', 'Calls', 'Contacts', 'Fresh Appt', 'Cancel', 'Re-Appt'])
                     THEN 'missing_column'
                WHEN longest_row IS NULL THEN 'no_rows'
                WHEN NOT all_readable THEN 'bad_metric'
                WHEN calls = 0 THEN 'zero_calls'
                ELSE 'ok' END AS status
    FROM known_runs LEFT JOIN run_totals USING (report_id)
    WHERE kind = 'insurance'
)
SELECT report_id, j.status, ok.agents, ok.data_avail, ok.calls, ok.calls_per_agent, ok.contacts, ok.contacts_pct,
       ok.fresh_bookings, ok.cancelled, ok.rescheduled
FROM classified j LEFT JOIN (FROM classified WHERE status = 'ok') ok USING (report_id)
