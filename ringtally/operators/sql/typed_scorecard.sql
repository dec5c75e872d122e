SELECT report_id, row_pos, agent, calls, contacts, fresh_bookings, cancelled, rescheduled, failed, cells
FROM typed_rows
