SELECT subject_id, hadm_id, stay_id, starttime, endtime, itemid, rate, rateuom, category, was_spread
FROM $usable_rows
