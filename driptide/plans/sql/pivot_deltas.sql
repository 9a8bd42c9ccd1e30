SELECT subject_id, hadm_id, stay_id, charttime, rateuom,
       sum(rate) FILTER (category = 'blood_products') AS blood_products,
       sum(rate) FILTER (category = 'bolus') AS bolus,
       sum(rate) FILTER (category = 'colloids') AS colloids,
       sum(rate) FILTER (category = 'crystalloids') AS crystalloids,
       sum(rate) FILTER (category = 'drips') AS drips,
       sum(rate) FILTER (category = 'enteral_nutrition') AS enteral_nutrition,
       sum(rate) FILTER (category = 'oral_gastric_intake') AS oral_gastric_intake,
       sum(rate) FILTER (category = 'parenteral_nutrition') AS parenteral_nutrition,
       sum(rate) FILTER (category = 'supplements') AS supplements
FROM $interval_deltas
GROUP BY ALL
