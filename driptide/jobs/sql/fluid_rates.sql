SELECT subject_id, hadm_id, stay_id, charttime AS starttime, lead(charttime) OVER series AS endtime,
       * EXCLUDE (subject_id, hadm_id, stay_id, charttime, rateuom)
FROM $total_rate
WINDOW series AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime NULLS FIRST)
