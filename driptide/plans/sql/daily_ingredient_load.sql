SELECT stay_id, moment::DATE AS chart_date, ingredient,
       fsum(ml * per_ml) AS quantity, count(DISTINCT itemid) AS n_items
FROM $dose_minutes
JOIN (SELECT itemid, unnest(ingredients, recursive := true) FROM d_items) USING (itemid)
WHERE ingredient IS NOT NULL AND per_ml IS NOT NULL
GROUP BY ALL
