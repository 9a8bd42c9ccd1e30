SELECT subject_id, hadm_id, stay_id, charttime, rateuom,
       coalesce(COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, charttime, rateuom)), 0)
FROM $running_rates
