SELECT TIMESTAMPTZ '2026-12-31 23:59:58+00' AS as_of, * FROM system_status
UNION ALL
SELECT TIMESTAMPTZ '2026-12-31 23:59:59+00', system_name, 1 FROM system_status
