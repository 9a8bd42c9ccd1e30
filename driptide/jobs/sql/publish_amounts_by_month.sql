SELECT date_trunc('month', starttime)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT (subject_id, hadm_id, stay_id)) AS n_series, sum(total_amount) AS total_ml
FROM $fluid_amounts
GROUP BY ALL
