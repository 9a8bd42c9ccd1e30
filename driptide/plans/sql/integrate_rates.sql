SELECT subject_id, hadm_id, stay_id, starttime, endtime,
       hours * COLUMNS(* EXCLUDE (subject_id, hadm_id, stay_id, starttime, endtime,
                                  total_rate, hours))
FROM $segment_hours
