WITH infusions AS (
    SELECT DISTINCT stay_id, orderid, prev_orderid, itemid, rateuom, rate, starttime, endtime
    FROM inputevents
    WHERE isfinite(rate)
)
SELECT later.stay_id, later.orderid, later.prev_orderid, itemid, rateuom, later.starttime,
       earlier.rate AS old_rate, later.rate AS new_rate,
       ['down', 'same', 'up'][2 + sign(new_rate - old_rate)::INTEGER] AS direction,
       date_diff('minute', earlier.endtime, later.starttime) AS pause_minutes
FROM infusions AS later JOIN infusions AS earlier USING (itemid, rateuom)
WHERE later.prev_orderid = earlier.orderid AND later.orderid <> earlier.orderid
