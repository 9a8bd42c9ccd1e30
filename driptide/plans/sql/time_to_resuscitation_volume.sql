WITH weighed AS (SELECT stay_id, intime, 30 * weight_kg AS target_ml FROM $arrivals WHERE weight_kg > 0),
progress AS (
    SELECT stay_id, date_diff('minute', intime, moment) + 1 AS n,
           sum(ml) OVER (PARTITION BY stay_id ORDER BY moment) AS given_ml
    FROM $dose_minutes JOIN weighed USING (stay_id)
    WHERE category IN ('crystalloids', 'bolus', 'colloids') AND moment >= intime
)
SELECT stay_id, target_ml, min(n) FILTER (given_ml >= target_ml - 1e-6) AS minutes_to_target,
       intime + to_minutes(minutes_to_target) AS reached_at
FROM weighed LEFT JOIN progress USING (stay_id)
GROUP BY stay_id, target_ml, intime
