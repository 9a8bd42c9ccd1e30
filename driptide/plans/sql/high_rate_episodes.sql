WITH high AS (
    SELECT *, moment - to_minutes(row_number() OVER (PARTITION BY stay_id ORDER BY moment)) AS run
    FROM $stay_minutes
    WHERE rate >= 500 - 1e-6
)
SELECT stay_id, min(moment) AS starttime, max(moment) + INTERVAL 1 MINUTE AS endtime,
       count(*) AS n_minutes, max(rate) AS peak_rate, fsum(ml) AS total_ml
FROM high
GROUP BY stay_id, run
HAVING count(*) >= 120
