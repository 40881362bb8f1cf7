WITH runs AS (
    SELECT TIMESTAMPTZ '2026-12-26 00:00:00+00' + to_hours(24 * day) AS as_of, day FROM range(7) t(day)
), states AS (
    SELECT as_of, count(present) AS arrived, count(present) FILTER (NOT is_old) AS rows_kept,
        min(last_activity) FILTER (NOT is_old) AS oldest_activity
    FROM (
        SELECT *, (last_activity < as_of - to_hours(720)) IS TRUE AS is_old
        FROM runs LEFT JOIN (SELECT *, true AS present FROM active_sessions)
            ON day = 6 OR (last_activity > as_of) IS NOT TRUE
    )
    GROUP BY as_of
)
SELECT as_of, arrived - lag(arrived, 1, 0) OVER (ORDER BY as_of) AS rows_added,
    arrived - rows_kept - lag(arrived - rows_kept, 1, 0) OVER (ORDER BY as_of) AS rows_purged,
    rows_kept, oldest_activity
FROM states
