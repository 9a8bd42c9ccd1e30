SELECT subject_id, hadm_id, stay_id, starttime, endtime FROM $fluid_rates
