SELECT subject_id, hadm_id, stay_id, unnest([starttime, endtime]) AS charttime,
       unnest([rate, -rate]) AS rate, rateuom, itemid, category, unnest([1, -1]) AS edge
FROM $usable_rows
