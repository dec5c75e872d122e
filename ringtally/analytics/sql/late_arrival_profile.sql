SELECT client, call_date, count(*) AS calls, count(*) FILTER (delay < 0) AS early_calls,
       count(*) FILTER (recorded_at::DATE > call_date) AS missed_calls,
       list(delay ORDER BY delay)[ceil(count(*) * 50 / 100)::BIGINT] AS lag_p50,
       list(delay ORDER BY delay)[ceil(count(*) * 95 / 100)::BIGINT] AS lag_p95,
       max(delay) AS lag_max, max(recorded_at) AS complete_at
FROM (SELECT *, floor((epoch_us(recorded_at) - epoch_us(moment)) / 1e6)::BIGINT AS delay FROM timed)
GROUP BY client, call_date
