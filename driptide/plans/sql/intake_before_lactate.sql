WITH results AS (
    SELECT stay_id, date_trunc('minute', charttime) AS taken, avg(valuenum) AS lactate
    FROM chartevents JOIN d_items USING (itemid)
    WHERE item_group = 'Lactate' AND isfinite(valuenum)
      AND stay_id IS NOT NULL AND charttime IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT *, lag(taken) OVER stay AS last_taken, lag(lactate) OVER stay AS previous_lactate
    FROM results
    WINDOW stay AS (PARTITION BY stay_id ORDER BY taken)
), shares AS (
    SELECT paired.*,
           [coalesce(rate, 0) / 60
                * greatest(date_diff('minute', greatest(starttime, edge), least(endtime, taken)), 0)
            FOR edge IN [taken - INTERVAL 6 HOUR, taken - INTERVAL 24 HOUR, last_taken]] AS ml
    FROM paired LEFT JOIN $doses USING (stay_id)
)
SELECT stay_id, taken AS charttime, lactate, sum(ml[1]) AS ml_6h, sum(ml[2]) AS ml_24h,
       previous_lactate, sum(ml[3]) FILTER (last_taken IS NOT NULL) AS ml_since_previous
FROM shares
GROUP BY stay_id, taken, lactate, previous_lactate
