-- uses: utc_events
SELECT *, 30 AS gap, 10 AS wait FROM utc_events
