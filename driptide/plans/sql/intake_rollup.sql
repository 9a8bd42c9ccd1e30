WITH labelled AS (
    SELECT coalesce(first_careunit, 'unknown') AS careunit,
           coalesce(admission_type, 'unknown') AS admission_type, category, stay_id, dose_ml
    FROM $doses
    LEFT JOIN icustays USING (stay_id)
    LEFT JOIN admissions ON admissions.hadm_id = icustays.hadm_id
)
SELECT careunit, admission_type, category, sum(dose_ml) AS total_ml, count(*) AS n_doses,
       count(DISTINCT stay_id) AS n_stays, total_ml / n_stays AS ml_per_stay
FROM labelled
GROUP BY CUBE (careunit, admission_type, category)
HAVING count(*) > 0
