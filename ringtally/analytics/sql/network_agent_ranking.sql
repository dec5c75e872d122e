SELECT *, rank() OVER (PARTITION BY kind ORDER BY bookings DESC) AS network_rank,
       rank() OVER (PARTITION BY kind, client ORDER BY bookings DESC) AS client_rank,
       sum(bookings) OVER (PARTITION BY kind ORDER BY bookings DESC)
           / nullif(sum(bookings) OVER (PARTITION BY kind), 0) AS cumulative_share
FROM (SELECT kind, client, agent_key, sum(fresh_bookings)::BIGINT AS bookings FROM booked_rows GROUP BY ALL)
