SELECT report_id, row_pos, agent, texts[1] AS calls, texts[2] AS contacts, texts[3] AS fresh_bookings,
       texts[4] AS cancelled, texts[5] AS rescheduled
FROM typed_rows
