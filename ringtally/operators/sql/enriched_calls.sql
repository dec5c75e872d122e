SELECT call_id, client, agent, call_date, model, brand, call_second,
       strftime(DATE '2000-01-01' + to_seconds(call_second), '%I:%M %p') AS clock_label,
       is_initiated, is_contact, is_reached
FROM joined
