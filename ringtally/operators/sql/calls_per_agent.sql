SELECT report_id, calls, agents, calls_per_agent FROM run_totals
