SELECT report_id, row_pos, calls, contacts, fresh_bookings, cancelled, rescheduled, failed FROM typed_rows
