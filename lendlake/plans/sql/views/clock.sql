SELECT TIMESTAMPTZ '2026-01-15 03:00:00+00' AS now
