SELECT stay_id, itemid, date_trunc('minute', charttime) AS moment, volume
FROM outputevents
WHERE stay_id IS NOT NULL AND charttime IS NOT NULL AND isfinite(volume) AND volumeuom = 'ml'
