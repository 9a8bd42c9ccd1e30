WITH minutes AS (SELECT DISTINCT stay_id, date_trunc('minute', charttime) AS moment FROM chartevents),
in_force AS (
    SELECT stay_id, moment,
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
    FROM minutes LEFT JOIN $dose_minutes USING (stay_id, moment)
    GROUP BY stay_id, moment
)
SELECT chart.stay_id, charttime, itemid, valuenum, in_force.* EXCLUDE (stay_id, moment)
FROM chartevents AS chart
LEFT JOIN in_force ON in_force.stay_id = chart.stay_id AND moment = date_trunc('minute', charttime)
