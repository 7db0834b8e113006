-- uses: ranked_stored
WITH periods AS (
    SELECT count_events,
           if(begin_status = 'pickup' AND end_status = 'dropoff',
              (epoch_us(end_timestamp) - epoch_us(begin_timestamp)) / 1e6, NULL) AS seconds,
           unnest([
               strftime(begin_timestamp, '%Y-%m-%dT%H'),
               strftime(begin_timestamp, '%Y-%m-%d'),
               'all'
           ]) AS period
    FROM ranked_stored
)
SELECT period, count(*) AS sessions, count(seconds) AS complete_sessions,
       sum(count_events)::BIGINT AS events,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM periods
GROUP BY period
