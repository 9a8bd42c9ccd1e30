SELECT * REPLACE (amount AS rate, 'mL/hour' AS rateuom, starttime + INTERVAL 1 HOUR AS endtime),
       true AS was_spread
FROM $fluid_rows
WHERE ordercategorydescription = 'Bolus'
UNION ALL
SELECT *, false
FROM $fluid_rows
WHERE ordercategorydescription IS DISTINCT FROM 'Bolus'
