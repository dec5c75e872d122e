SELECT *, calls / sum(calls) OVER (PARTITION BY client, weekday) AS volume_share,
       if(calls >= 20,
          row_number() OVER (PARTITION BY client, weekday, calls >= 20 ORDER BY contact_share DESC, call_hour)::INT,
          NULL) AS hour_rank
FROM (SELECT client, isodow(call_date)::INT AS weekday, call_hour, count(*) AS calls,
             count(*) FILTER (is_contact) AS contacts, contacts / count(*) AS contact_share
      FROM timed
      GROUP BY client, weekday, call_hour)
