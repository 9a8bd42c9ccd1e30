WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS own_minutes
    FROM (SELECT DISTINCT stay_id, moment, category FROM $dose_minutes WHERE rate > 0)
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_minutes,
       count(DISTINCT stay_id) AS n_stays,
       count(*) / max(a.own_minutes) AS share_of_a, count(*) / max(b.own_minutes) AS share_of_b
FROM active AS a JOIN active AS b USING (stay_id, moment)
WHERE a.category < b.category
GROUP BY ALL
