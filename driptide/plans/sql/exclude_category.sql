SELECT subject_id, hadm_id, stay_id, starttime, endtime, itemid, amount, amountuom,
       rate, rateuom, ordercategoryname, ordercategorydescription
FROM $fluid_rows
