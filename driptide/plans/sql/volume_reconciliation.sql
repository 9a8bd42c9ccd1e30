SELECT subject_id, hadm_id, stay_id, count(amountuom) AS n_rows,
       coalesce(sum(amount), 0) AS recorded_ml,
       coalesce(sum(amount) FILTER (rate IS NULL
                                    AND ordercategorydescription IS DISTINCT FROM 'Bolus'),
                0) AS unrated_ml,
       coalesce(sum(total_amount), 0) AS derived_ml,
       isfinite(derived_ml) AND isfinite(recorded_ml)
           AND abs(derived_ml - recorded_ml) <= 0.001 + 0.01 * abs(recorded_ml) AS agrees
FROM (SELECT * FROM $fluid_rows UNION ALL BY NAME SELECT * FROM $fluid_amounts)
GROUP BY subject_id, hadm_id, stay_id
