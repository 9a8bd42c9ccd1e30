SELECT stay_id, orderid, itemid, item_label, starttime,
       rate * CASE lower(trim(rateuom, ' '))
                  WHEN 'ml/hour' THEN 1
                  WHEN 'ml/min' THEN 60
                  WHEN 'ml/kg/hour'
                      THEN if(isfinite(patientweight) AND patientweight > 0, patientweight, NULL)
              END AS ml_per_hour,
       max_rate
FROM inputevents JOIN d_items USING (itemid)
WHERE ordercategorydescription IS DISTINCT FROM 'Bolus' AND isfinite(rate)
  AND ml_per_hour > max_rate + 0.001
