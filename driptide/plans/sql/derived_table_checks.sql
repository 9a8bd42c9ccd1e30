WITH segments AS (
    SELECT *, [blood_products, bolus, colloids, crystalloids, drips, enteral_nutrition,
           oral_gastric_intake, parenteral_nutrition, supplements] AS rates
    FROM $fluid_rates
)
SELECT subject_id, hadm_id, stay_id, count(*) AS n_rows,
       count(*) FILTER (endtime IS NULL) AS n_open,
       count(*) FILTER (starttime IS NULL) AS n_null_start,
       count(*) FILTER (starttime = endtime) AS n_zero_length,
       count(*) FILTER (list_bool_or([rate < -1e-6 FOR rate IN rates])) AS n_negative,
       count(*) FILTER (starttime < endtime
                        AND list_bool_and([abs(rate) <= 1e-6 FOR rate IN rates])) AS n_idle,
       n_open = 1 AND n_null_start = 0 AND n_zero_length = 0 AND n_negative = 0 AS is_sound
FROM segments
GROUP BY subject_id, hadm_id, stay_id
