SELECT client, call_date, board,
       row_number() OVER (PARTITION BY client, call_date, board
                          ORDER BY direction * unique_contacts, agent_key)::INT AS position,
       agent_key, unique_contacts, calls
FROM (SELECT client, call_date, agent_key, count(*) AS calls,
             count(DISTINCT interaction_id) FILTER (is_contact) AS unique_contacts
      FROM dated
      WHERE agent IS NOT NULL
      GROUP BY ALL),
     (VALUES ('top', -1), ('bottom', 1)) AS sides(board, direction)
QUALIFY position <= 10
