SELECT *
FROM active_sessions
WHERE (last_activity < TIMESTAMPTZ '2026-12-02 00:00:00+00') IS NOT TRUE
