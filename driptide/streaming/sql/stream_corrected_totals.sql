WITH corrected AS $merge_corrections
SELECT stay_id, count(*) AS n_doses, fsum(dose_ml) AS total_ml
FROM (WITH inputevents AS (SELECT * FROM corrected) SELECT * FROM $doses)
GROUP BY stay_id
