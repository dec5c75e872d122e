SELECT report_id, contacts, calls, contacts_pct FROM run_totals
