SELECT stays.stay_id,
       coalesce(sum(ml) FILTER (category = 'blood_products'), 0) AS blood_products,
       coalesce(sum(ml) FILTER (category = 'bolus'), 0) AS bolus,
       coalesce(sum(ml) FILTER (category = 'colloids'), 0) AS colloids,
       coalesce(sum(ml) FILTER (category = 'crystalloids'), 0) AS crystalloids,
       coalesce(sum(ml) FILTER (category = 'drips'), 0) AS drips,
       coalesce(sum(ml) FILTER (category = 'enteral_nutrition'), 0) AS enteral_nutrition,
       coalesce(sum(ml) FILTER (category = 'oral_gastric_intake'), 0) AS oral_gastric_intake,
       coalesce(sum(ml) FILTER (category = 'parenteral_nutrition'), 0) AS parenteral_nutrition,
       coalesce(sum(ml) FILTER (category = 'supplements'), 0) AS supplements,
       coalesce(sum(ml), 0) AS total_ml,
       total_ml / weight_kg AS ml_per_kg,
       coalesce(outtime < intime + INTERVAL 24 HOUR, false) AS left_early
FROM $arrivals AS stays
LEFT JOIN $dose_minutes AS given
       ON given.stay_id = stays.stay_id AND moment >= intime AND moment < intime + INTERVAL 24 HOUR
GROUP BY stays.stay_id, weight_kg, intime, outtime
