SELECT stay_id, date_trunc('hour', moment) AS hour_start, category, fsum(ml) AS total_ml,
       count(*) FILTER (moment = starttime OR minute(moment) = 0) AS n_doses
FROM $dose_minutes
GROUP BY stay_id, hour_start, category
