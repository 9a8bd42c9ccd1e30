WITH RECURSIVE orders AS (SELECT DISTINCT orderid FROM inputevents WHERE orderid IS NOT NULL),
links AS (
    SELECT DISTINCT unnest([orderid, prev_orderid]) AS a, unnest([prev_orderid, orderid]) AS b
    FROM inputevents
    WHERE orderid IS NOT NULL AND prev_orderid IN (SELECT orderid FROM orders)
), reached(origin, orderid) AS (
    -- The smallest order of a chain has no smaller neighbour.
    SELECT orderid, orderid FROM orders WHERE orderid NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = orderid
), members AS (SELECT orderid, min(origin) AS chain_id FROM reached GROUP BY orderid),
chains AS (
    SELECT chain_id, count(DISTINCT orderid) AS n_orders,
           min(starttime) AS chain_start, max(endtime) AS chain_end
    FROM inputevents JOIN members USING (orderid)
    GROUP BY chain_id
)
SELECT * FROM members JOIN chains USING (chain_id)
