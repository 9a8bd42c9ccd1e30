WITH drugs AS (
    SELECT orderid, itemid, count(*) OVER (PARTITION BY orderid) AS n_drugs
    FROM inputevents
    WHERE amountuom IN ('mg', 'mmol') AND itemid IS NOT NULL
    GROUP BY orderid, itemid
)
SELECT drugs.itemid, item_label, item_group, count(DISTINCT orderid) AS n_orders,
       fsum(dose_ml / n_drugs) AS carrier_ml, carrier_ml / n_orders AS ml_per_order
FROM drugs
JOIN $doses USING (orderid)
LEFT JOIN d_items ON d_items.itemid = drugs.itemid
GROUP BY drugs.itemid, item_label, item_group
