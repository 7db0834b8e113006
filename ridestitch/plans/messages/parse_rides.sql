-- uses: valid_events
SELECT * EXCLUDE (watermark) FROM valid_events
