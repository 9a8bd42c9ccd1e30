WITH hours AS (
    SELECT stay_id, date_trunc('hour', moment) + INTERVAL 1 HOUR AS full_hour,
           fsum(intake - output) AS net
    FROM $flows
    GROUP BY ALL
), gains AS (SELECT *, sum(net) OVER (PARTITION BY stay_id ORDER BY full_hour) AS gain FROM hours)
SELECT stay_id, greatest(max(gain), 0) AS peak_net_ml,
       peak_net_ml / (10 * weight_kg) AS peak_percent,
       min(full_hour) FILTER (gain >= 100 * weight_kg - 1e-6) AS onset_hour
FROM icustays LEFT JOIN gains USING (stay_id)
WHERE isfinite(weight_kg) AND weight_kg > 0
GROUP BY stay_id, weight_kg
