SELECT report_id, agents FROM run_totals
