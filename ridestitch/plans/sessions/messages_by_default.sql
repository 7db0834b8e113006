-- uses: valid_events
SELECT *, 30 AS gap, 10 AS wait FROM valid_events
