WITH windows AS (
    SELECT stay_id, moment,
           sum(rate) OVER (PARTITION BY stay_id ORDER BY moment
                           ROWS BETWEEN CURRENT ROW AND 1439 FOLLOWING) / 60 AS ml
    FROM $every_minute
)
SELECT stay_id, min(moment) FILTER (ml >= peak_ml - 1e-6) AS window_start, peak_ml
FROM (SELECT *, max(ml) OVER (PARTITION BY stay_id) AS peak_ml FROM windows)
GROUP BY stay_id, peak_ml
