WITH given AS $doses,
bounds AS (SELECT DISTINCT stay_id, unnest([starttime, endtime]) AS begins FROM given),
segments AS (SELECT *, lead(begins) OVER (PARTITION BY stay_id ORDER BY begins) AS ends FROM bounds)
SELECT segments.stay_id, begins AS starttime, ends AS endtime,
       coalesce(sum(rate) FILTER (category = 'blood_products'), 0) AS blood_products,
       coalesce(sum(rate) FILTER (category = 'bolus'), 0) AS bolus,
       coalesce(sum(rate) FILTER (category = 'colloids'), 0) AS colloids,
       coalesce(sum(rate) FILTER (category = 'crystalloids'), 0) AS crystalloids,
       coalesce(sum(rate) FILTER (category = 'drips'), 0) AS drips,
       coalesce(sum(rate) FILTER (category = 'enteral_nutrition'), 0) AS enteral_nutrition,
       coalesce(sum(rate) FILTER (category = 'oral_gastric_intake'), 0) AS oral_gastric_intake,
       coalesce(sum(rate) FILTER (category = 'parenteral_nutrition'), 0) AS parenteral_nutrition,
       coalesce(sum(rate) FILTER (category = 'supplements'), 0) AS supplements,
       coalesce(sum(rate), 0) AS total_rate
FROM segments
LEFT JOIN given
       ON given.stay_id = segments.stay_id AND given.starttime <= begins AND begins < given.endtime
WHERE ends IS NOT NULL
GROUP BY segments.stay_id, begins, ends
