SELECT client, kind, month_start, board,
       row_number() OVER (PARTITION BY client, kind, month_start, board
                          ORDER BY direction * bookings, agent_key)::INT AS position,
       agent_key, bookings, days_listed
FROM (SELECT client, kind, date_trunc('month', report_date)::DATE AS month_start, agent_key,
             sum(fresh_bookings)::BIGINT AS bookings, count(DISTINCT report_date) AS days_listed
      FROM booked_rows
      GROUP BY ALL),
     (VALUES ('top', -1), ('bottom', 1)) AS sides(board, direction)
QUALIFY position <= 10
