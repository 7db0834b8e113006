-- uses: track_steps
WITH steps AS (
    SELECT hour(ts)::INT AS hour_of_day, metres / 1000 AS k, seconds / 60 AS m, meter_increment AS c
    FROM track_steps
    WHERE index_rise = 1 AND seconds > 0 AND seconds < 30 AND metres <= 50 * seconds
      AND isfinite(meter_increment)
),
fits AS (
    SELECT hour_of_day,
           sum(k * k) * sum(m * m) AS scale,
           if(scale - sum(k * m) ** 2 > 1e-12 * scale, scale - sum(k * m) ** 2, NULL)
               AS determinant,
           (sum(m * m) * sum(k * c) - sum(k * m) * sum(m * c)) / determinant AS per_km,
           (sum(k * k) * sum(m * c) - sum(k * m) * sum(k * c)) / determinant AS per_minute
    FROM steps
    GROUP BY hour_of_day
)
SELECT hour_of_day, count(*) AS step_count, per_km, per_minute,
       sqrt(avg((c - per_km * k - per_minute * m) ** 2)) AS rmse
FROM steps
JOIN fits USING (hour_of_day)
GROUP BY ALL
HAVING step_count >= 30
