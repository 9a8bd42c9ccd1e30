WITH given AS (SELECT *, row_number() OVER () AS dose FROM $doses WHERE itemid IS NOT NULL),
shared AS (
    SELECT *
    FROM (SELECT stay_id, itemid, dose,
                 unnest(range(starttime, endtime, INTERVAL 1 MINUTE)) AS moment
          FROM given)
    QUALIFY count(*) OVER (PARTITION BY stay_id, itemid, moment) > 1
), overlapping AS (
    SELECT stay_id, itemid, count(DISTINCT dose) AS n_overlapping,
           count(DISTINCT moment) AS overlap_minutes
    FROM shared
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY stay_id, itemid, starttime, endtime, rate) AS copy_no
    FROM given
)
SELECT stay_id, itemid, count(*) AS n_doses, n_overlapping, overlap_minutes,
       count(*) FILTER (copy_no > 1) AS n_copies, sum(if(copy_no > 1, dose_ml, 0)) AS copied_ml
FROM marked JOIN overlapping USING (stay_id, itemid)
GROUP BY ALL
