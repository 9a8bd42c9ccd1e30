WITH RECURSIVE passes(itemid, rateuom, pass, kept, n_before) AS (
    SELECT itemid, rateuom, 0, list(rate), count(*) + 1
    FROM inputevents
    WHERE itemid IS NOT NULL AND rateuom IS NOT NULL AND isfinite(rate) AND rate > 0
    GROUP BY itemid, rateuom
    UNION ALL
    SELECT itemid, rateuom, pass + 1,
           [rate FOR rate IN kept IF abs(ln(rate) - mean) <= 3 * deviation + 1e-6], len(kept)
    FROM (SELECT *, list_avg([ln(rate) FOR rate IN kept]) AS mean,
                 list_stddev_pop([ln(rate) FOR rate IN kept]) AS deviation
          FROM passes
          WHERE len(kept) < n_before)
)
SELECT itemid, rateuom, max(len(kept)) AS n_rows, min(len(kept)) AS n_kept,
       max(pass) - 1 AS n_rounds, max(list_min(kept)) AS low_rate, min(list_max(kept)) AS high_rate,
       arg_max(exp(list_avg([ln(rate) FOR rate IN kept])), pass) AS typical_rate
FROM passes
GROUP BY itemid, rateuom
