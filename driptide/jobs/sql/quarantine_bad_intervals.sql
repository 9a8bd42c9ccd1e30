WITH adjusted AS (
    SELECT *, coalesce(ordercategorydescription = 'Bolus', false) AS is_bolus,
           if(is_bolus, amount, rate) AS flow,
           if(is_bolus, starttime + INTERVAL 1 HOUR, endtime) AS stops
    FROM $fluid_rows
)
SELECT subject_id, hadm_id, stay_id, starttime, endtime, itemid, amount, amountuom,
       rate, rateuom, ordercategoryname, ordercategorydescription,
       CASE WHEN subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL THEN 'missing_key'
            WHEN starttime IS NULL OR stops IS NULL THEN 'missing_time'
            WHEN stops < starttime THEN 'reversed'
            WHEN stops = starttime THEN 'zero_length'
            WHEN flow < 0 OR NOT isfinite(flow) THEN 'bad_rate'
            WHEN NOT is_bolus AND rateuom IS DISTINCT FROM 'mL/hour' THEN 'rate_unit' END AS reason
FROM adjusted
WHERE flow IS NOT NULL AND reason IS NOT NULL
