SELECT stay_id, orderid, starttime, amount
FROM inputevents
WHERE amountuom = 'ml' AND ordercategoryname = '03-IV Fluid Bolus'
  AND ordercategorydescription = 'Bolus'
  AND stay_id IS NOT NULL AND starttime IS NOT NULL AND isfinite(amount) AND amount > 0
