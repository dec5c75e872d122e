SELECT client, agent_key, call_date, calls,
       list_median(history) AS usual_calls,
       greatest(list_median([abs(n - list_median(history)) FOR n IN history]), 1) AS spread,
       (calls - usual_calls) / spread AS score,
       if(score > 0, 'high', 'low') AS direction
FROM (SELECT client, agent_key, call_date, count(*) AS calls,
             list(count(*)) OVER (PARTITION BY client, agent_key ORDER BY call_date
                                  ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS history
      FROM dated
      WHERE agent IS NOT NULL
      GROUP BY client, agent_key, call_date)
WHERE len(history) >= 7 AND abs(calls - usual_calls) > 4 * spread
