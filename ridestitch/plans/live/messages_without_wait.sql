-- uses: valid_events
SELECT *, 60 AS gap, 0 AS wait FROM valid_events
