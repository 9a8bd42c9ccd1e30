SELECT subject_id, hadm_id, stay_id, charttime, rateuom,
       sum(COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, charttime, rateuom))) OVER series
FROM $pivot_deltas
WINDOW series AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime NULLS FIRST)
