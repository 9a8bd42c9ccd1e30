SELECT *, date_diff('minute', starttime, endtime) AS n_minutes, rate * n_minutes / 60 AS dose_ml
FROM (SELECT * REPLACE (date_trunc('minute', starttime) AS starttime,
                        date_trunc('minute', endtime) AS endtime)
      FROM $usable_rows)
WHERE stay_id IS NOT NULL AND isfinite(rate) AND starttime < endtime
