WITH flagged AS (
    SELECT session_id, last_activity AS moment,
        epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY session_id ORDER BY moment)
            > 30 * 86400000000 AS after_pause
    FROM active_sessions
    WHERE session_id IS NOT NULL AND last_activity IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY moment) AS spell
    FROM flagged
)
SELECT session_id, min(moment) AS first_activity, max(moment) AS last_activity,
    count(*) AS activity_rows
FROM numbered
GROUP BY session_id, spell
HAVING epoch_us((SELECT max(moment) FROM flagged)) - epoch_us(max(moment)) > 30 * 86400000000
