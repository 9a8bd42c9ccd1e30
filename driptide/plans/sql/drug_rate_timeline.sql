WITH infusions AS (
    SELECT * FROM inputevents
    WHERE amountuom IN ('mg', 'mmol') AND isfinite(rate) AND starttime < endtime
), bounds AS (
    SELECT DISTINCT stay_id, itemid, rateuom, unnest([starttime, endtime]) AS begins FROM infusions
), segments AS (
    SELECT *, lead(begins) OVER (PARTITION BY stay_id, itemid, rateuom ORDER BY begins) AS ends
    FROM bounds
)
SELECT stay_id, itemid, rateuom, begins AS starttime, ends AS endtime,
       sum(rate) AS rate, count(*) AS n_running, item_label
FROM segments
JOIN infusions USING (stay_id, itemid, rateuom)
LEFT JOIN d_items USING (itemid)
WHERE infusions.starttime <= begins AND begins < infusions.endtime
GROUP BY stay_id, itemid, rateuom, begins, ends, item_label
