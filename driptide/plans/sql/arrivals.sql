SELECT * REPLACE (date_trunc('minute', intime) AS intime, date_trunc('minute', outtime) AS outtime,
                  if(isfinite(weight_kg) AND weight_kg > 0, weight_kg, NULL) AS weight_kg)
FROM icustays
WHERE intime IS NOT NULL
