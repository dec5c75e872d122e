SELECT report_id, calls, contacts, fresh_bookings, cancelled, rescheduled, all_readable FROM run_totals
