SELECT * FROM calls WHERE call_date IS NOT NULL
