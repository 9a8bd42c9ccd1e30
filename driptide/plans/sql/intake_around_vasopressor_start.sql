WITH anchors AS (
    SELECT stay_id, date_trunc('minute', min(starttime)) AS anchor
    FROM inputevents JOIN d_items USING (itemid)
    WHERE item_group = 'Vasopressor' AND isfinite(rate) AND rate > 0
      AND stay_id IS NOT NULL AND starttime IS NOT NULL
    GROUP BY stay_id
), given AS (
    SELECT stay_id, floor(date_diff('minute', anchor, moment) / 60) AS hours, fsum(ml) AS ml
    FROM $dose_minutes JOIN anchors USING (stay_id)
    GROUP BY ALL
)
SELECT hours::INTEGER AS hour_offset, count(*) AS n_stays,
       avg(coalesce(ml, 0)) AS mean_ml, median(coalesce(ml, 0)) AS median_ml
FROM (SELECT stay_id, unnest(range(-12, 24)) AS hours FROM anchors)
LEFT JOIN given USING (stay_id, hours)
GROUP BY ALL
