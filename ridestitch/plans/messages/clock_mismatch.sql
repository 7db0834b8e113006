-- uses: judged_messages
SELECT ride_id, count(*) AS events, count(*) FILTER (skew <> 0) AS mismatched,
       min(skew) AS min_skew_ms, max(skew) AS max_skew_ms,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_ms
FROM (SELECT *, epoch_ms(timestamp) - epoch_ms(ts) AS skew FROM judged_messages)
WHERE error_message IS NULL AND ts IS NOT NULL
GROUP BY ride_id
HAVING mismatched > 0
