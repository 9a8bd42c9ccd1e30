SELECT 'fluid_rates' AS table_name, count(*) AS n_rows,
       count(DISTINCT (subject_id, hadm_id, stay_id)) AS n_series,
       count(*) FILTER (endtime IS NULL) AS n_open,
       min(starttime) AS first_start, max(starttime) AS last_start, sum(total_rate) AS total_sum
FROM $fluid_rates
UNION ALL
SELECT 'fluid_amounts' AS table_name, count(*) AS n_rows,
       count(DISTINCT (subject_id, hadm_id, stay_id)) AS n_series,
       count(*) FILTER (endtime IS NULL) AS n_open,
       min(starttime) AS first_start, max(starttime) AS last_start, sum(total_amount) AS total_sum
FROM $fluid_amounts
