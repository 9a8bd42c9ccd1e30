WITH totals AS (
    SELECT date_trunc('month', moment)::DATE AS month_start, category, itemid, fsum(ml) AS total_ml
    FROM $dose_minutes
    WHERE itemid IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT own.*, sum(other.total_ml) AS group_ml,
           count(*) FILTER (if(abs(other.total_ml - own.total_ml) <= 1e-6,
                               other.itemid <= own.itemid,
                               other.total_ml > own.total_ml))::INTEGER AS volume_rank
    FROM totals AS own JOIN totals AS other USING (month_start, category)
    GROUP BY ALL
)
SELECT month_start, category, volume_rank, itemid, item_label, total_ml,
       if(group_ml >= 1e-6, total_ml / group_ml, NULL) AS volume_share
FROM compared LEFT JOIN d_items USING (itemid)
WHERE volume_rank <= 5
