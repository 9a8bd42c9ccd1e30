WITH days AS (
    SELECT stay_id, floor(date_diff('minute', intime, moment) / 1440)::INTEGER + 1 AS icu_day,
           weight_kg, fsum(ml) AS total_ml
    FROM $dose_minutes JOIN $arrivals USING (stay_id)
    GROUP BY ALL
)
SELECT stay_id, icu_day, total_ml,
       sum(total_ml) OVER (PARTITION BY stay_id ORDER BY icu_day) AS cumulative_ml,
       total_ml / weight_kg AS ml_per_kg
FROM days
