WITH flowing AS (SELECT DISTINCT stay_id, moment FROM $dose_minutes WHERE rate > 0),
last_ends AS (SELECT stay_id, max(moment) + INTERVAL 1 MINUTE AS last_end FROM flowing GROUP BY 1),
watched AS (
    SELECT stay_id, unnest(range(intime, coalesce(outtime, last_end), INTERVAL 1 MINUTE)) AS moment
    FROM $arrivals LEFT JOIN last_ends USING (stay_id)
), dry AS (
    SELECT *, moment - to_minutes(row_number() OVER (PARTITION BY stay_id ORDER BY moment)) AS run
    FROM watched ANTI JOIN flowing USING (stay_id, moment)
)
SELECT stay_id, min(moment) AS gap_start, max(moment) + INTERVAL 1 MINUTE AS gap_end,
       count(*) AS gap_minutes
FROM dry
GROUP BY stay_id, run
HAVING count(*) >= 240
