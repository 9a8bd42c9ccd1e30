SELECT stay_id, time_bucket(INTERVAL 12 HOUR, moment, TIMESTAMP '2000-01-01 07:00') AS shift_start,
       fsum(intake) AS intake_ml, fsum(output) AS output_ml, fsum(intake - output) AS net_ml
FROM $flows
GROUP BY ALL
