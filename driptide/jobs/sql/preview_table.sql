SELECT *
FROM $fluid_rates
ORDER BY subject_id NULLS FIRST, hadm_id NULLS FIRST, stay_id NULLS FIRST,
         starttime NULLS FIRST, endtime NULLS FIRST
LIMIT 1000
