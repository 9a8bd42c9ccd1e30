WITH flowing AS (
    SELECT *, max(endtime) OVER (PARTITION BY stay_id, category ORDER BY starttime
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM $doses
    WHERE rate > 0
), numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR starttime > reach)
                       OVER (PARTITION BY stay_id, category ORDER BY starttime) AS episode_no
    FROM flowing
)
SELECT stay_id, category, episode_no, min(starttime) AS starttime, max(endtime) AS endtime,
       count(*) AS n_doses, sum(dose_ml) AS total_ml
FROM numbered
GROUP BY ALL
