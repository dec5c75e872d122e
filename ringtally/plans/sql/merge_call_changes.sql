SELECT * FROM merged_calls
