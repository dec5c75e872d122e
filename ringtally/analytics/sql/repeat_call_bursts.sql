SELECT client, interaction_id, count(*) AS rings, count(*) FILTER (burden >= 5) AS excess_rings,
       min(moment) FILTER (burden >= 5) AS first_excess_at, max(burden) AS peak_load,
       first(moment ORDER BY burden DESC, moment) AS peak_at
FROM (SELECT *, count(*) OVER (PARTITION BY client, interaction_id ORDER BY moment
                               RANGE INTERVAL 86399 SECONDS PRECEDING) AS burden
      FROM (SELECT DISTINCT client, interaction_id, moment FROM lead_calls))
GROUP BY client, interaction_id
HAVING peak_load >= 5
