SELECT report_id, data_avail, calls, contacts
FROM known_runs LEFT JOIN run_totals USING (report_id)
