WITH given AS (SELECT *, date_trunc('hour', moment) AS hour_start FROM $dose_minutes),
spans AS (SELECT stay_id, min(hour_start) AS begins, max(hour_start) AS ends FROM given GROUP BY 1),
grid AS (
    SELECT stay_id, unnest(generate_series(begins, ends, INTERVAL 1 HOUR)) AS hour_start FROM spans
)
SELECT stay_id, hour_start,
       coalesce(sum(ml) FILTER (category = 'blood_products'), 0) AS blood_products,
       coalesce(sum(ml) FILTER (category = 'bolus'), 0) AS bolus,
       coalesce(sum(ml) FILTER (category = 'colloids'), 0) AS colloids,
       coalesce(sum(ml) FILTER (category = 'crystalloids'), 0) AS crystalloids,
       coalesce(sum(ml) FILTER (category = 'drips'), 0) AS drips,
       coalesce(sum(ml) FILTER (category = 'enteral_nutrition'), 0) AS enteral_nutrition,
       coalesce(sum(ml) FILTER (category = 'oral_gastric_intake'), 0) AS oral_gastric_intake,
       coalesce(sum(ml) FILTER (category = 'parenteral_nutrition'), 0) AS parenteral_nutrition,
       coalesce(sum(ml) FILTER (category = 'supplements'), 0) AS supplements,
       coalesce(sum(ml), 0) AS total_ml
FROM grid LEFT JOIN given USING (stay_id, hour_start)
GROUP BY stay_id, hour_start
