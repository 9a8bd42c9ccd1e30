WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY stay_id, starttime::DATE) AS basket, itemid
    FROM inputevents
    WHERE stay_id IS NOT NULL AND starttime IS NOT NULL AND itemid IS NOT NULL
), singles AS (
    SELECT itemid, list(basket) AS holders, (SELECT max(basket) FROM contents) AS total
    FROM contents
    GROUP BY itemid
), common AS (SELECT * FROM singles WHERE len(holders) >= greatest(10, total / 50)),
grown(itemids, baskets, n_all) AS (
    SELECT [itemid], holders, total FROM common
    UNION ALL
    SELECT itemids || [itemid], list_intersect(baskets, holders), total
    FROM grown JOIN common ON itemid > itemids[-1]
    WHERE len(list_intersect(baskets, holders)) >= greatest(10, total / 50)
)
SELECT itemids, len(itemids)::INTEGER AS set_size, len(baskets) AS n_baskets,
       len(baskets) / n_all AS basket_share
FROM grown
WHERE len(itemids) >= 2
