WITH numbered AS (
    SELECT report_id, row_number() OVER (PARTITION BY client, kind ORDER BY report_date) AS run_no
    FROM known_runs
    WHERE is_latest
), qualified AS (
    SELECT client, kind, agent_key, report_date, run_no, min(board) AS board
    FROM boards JOIN numbered USING (report_id)
    WHERE agent_key IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT boards.board) = 1
)
SELECT client, kind, agent_key, board, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*) AS reports
FROM (SELECT *, run_no - row_number() OVER (PARTITION BY client, kind, agent_key, board ORDER BY run_no) AS streak
      FROM qualified)
GROUP BY client, kind, agent_key, board, streak
HAVING reports >= 3
