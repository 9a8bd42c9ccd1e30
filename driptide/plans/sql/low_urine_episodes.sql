WITH charted AS (
    SELECT stay_id, date_trunc('minute', charttime) AS moment,
           volume * CASE lower(trim(volumeuom)) WHEN 'ml' THEN 1 WHEN 'l' THEN 1000 END AS converted
    FROM outputevents JOIN d_items USING (itemid)
    WHERE item_group = 'Urine' AND charttime IS NOT NULL
), collections AS (
    SELECT stay_id, weight_kg, moment AS ends,
           if(bool_and(coalesce(isfinite(converted) AND converted >= 0, false)), sum(converted), NULL)
               AS ml,
           lag(moment) OVER (PARTITION BY stay_id ORDER BY moment) AS begins
    FROM charted JOIN icustays USING (stay_id)
    WHERE weight_kg BETWEEN 20 AND 300
    GROUP BY stay_id, weight_kg, moment
), checked AS (
    SELECT *, date_diff('minute', begins, ends) AS length,
           coalesce(length <= 720 AND ml / weight_kg * 60 / length < 0.5 - 1e-6, false) AS is_low
    FROM collections
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_low) OVER (PARTITION BY stay_id ORDER BY ends) AS run
    FROM checked
)
SELECT stay_id, min(begins) AS starttime, max(ends) AS endtime, sum(length)::BIGINT AS n_minutes,
       sum(ml) AS urine_ml, urine_ml / weight_kg * 60 / n_minutes AS ml_per_kg_hour
FROM numbered
WHERE is_low
GROUP BY stay_id, weight_kg, run
HAVING n_minutes >= 360
