SELECT report_id, row_pos, fresh_bookings, contacts,
       round_even(fresh_bookings / nullif(contacts, 0) * 100, 0)::BIGINT AS bookings_pct
FROM typed_rows
