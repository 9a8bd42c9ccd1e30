SELECT ordercategoryname, rateuom, category, listed_as AS meant_category,
       coalesce(lower(rateuom) = 'ml/hour', false) AS unit_is_hourly,
       count(*) AS n_rows, count(DISTINCT stay_id) AS n_stays,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM $usable_rows
LEFT JOIN $category_labels
       ON lower(regexp_replace(label, '[^A-Za-z0-9]', '', 'g'))
        = lower(regexp_replace(ordercategoryname, '[^A-Za-z0-9]', '', 'g'))
GROUP BY ordercategoryname, rateuom, category, listed_as
