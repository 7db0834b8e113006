-- uses: utc_events
SELECT *, unnest([10, 20, 30, 60, 120, 300]) AS gap FROM utc_events
