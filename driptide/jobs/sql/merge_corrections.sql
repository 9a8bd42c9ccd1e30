WITH winners AS (
    SELECT *
    FROM input_corrections
    WHERE orderid IS NOT NULL AND itemid IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY orderid, itemid ORDER BY change_id DESC) = 1
), corrected AS (
    SELECT * FROM inputevents ANTI JOIN winners USING (orderid, itemid)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type = 'upsert'
)
SELECT orderid, subject_id, hadm_id, stay_id, starttime, endtime, itemid, amount, amountuom,
       rate, rateuom, ordercategoryname, ordercategorydescription, change_id
FROM corrected
