SELECT stay_id, moment, sum(rate) AS rate, sum(ml) AS ml, count(*) AS n_running
FROM $dose_minutes
GROUP BY ALL
