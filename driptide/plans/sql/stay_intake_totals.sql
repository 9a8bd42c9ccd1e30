SELECT stay_id, icustays.hadm_id, count(*) AS n_doses,
       min(starttime) AS first_start, max(endtime) AS last_end,
       coalesce(sum(dose_ml) FILTER (category = 'blood_products'), 0) AS blood_products,
       coalesce(sum(dose_ml) FILTER (category = 'bolus'), 0) AS bolus,
       coalesce(sum(dose_ml) FILTER (category = 'colloids'), 0) AS colloids,
       coalesce(sum(dose_ml) FILTER (category = 'crystalloids'), 0) AS crystalloids,
       coalesce(sum(dose_ml) FILTER (category = 'drips'), 0) AS drips,
       coalesce(sum(dose_ml) FILTER (category = 'enteral_nutrition'), 0) AS enteral_nutrition,
       coalesce(sum(dose_ml) FILTER (category = 'oral_gastric_intake'), 0) AS oral_gastric_intake,
       coalesce(sum(dose_ml) FILTER (category = 'parenteral_nutrition'), 0) AS parenteral_nutrition,
       coalesce(sum(dose_ml) FILTER (category = 'supplements'), 0) AS supplements,
       sum(dose_ml) AS total_ml,
       CASE WHEN icustays.hadm_id IS NOT NULL AND sum(sum(dose_ml)) OVER admission >= 1e-6
            THEN sum(dose_ml) / sum(sum(dose_ml)) OVER admission END AS admission_share
FROM $doses LEFT JOIN icustays USING (stay_id)
GROUP BY stay_id, icustays.hadm_id
WINDOW admission AS (PARTITION BY icustays.hadm_id)
