WITH bounds AS (
    SELECT DISTINCT coalesce(first_careunit, 'unknown') AS careunit,
           unnest([starttime, endtime]) AS moment
    FROM $doses LEFT JOIN icustays USING (stay_id)
), running AS (
    SELECT coalesce(first_careunit, 'unknown') AS careunit, moment,
           sum(rate) AS rate, sum(n_running)::BIGINT AS doses, count(*) AS stays
    FROM $stay_minutes LEFT JOIN icustays USING (stay_id)
    GROUP BY ALL
)
SELECT careunit, moment AS starttime,
       lead(moment) OVER (PARTITION BY careunit ORDER BY moment) AS endtime,
       coalesce(rate, 0) AS total_rate, coalesce(doses, 0) AS n_doses, coalesce(stays, 0) AS n_stays
FROM bounds LEFT JOIN running USING (careunit, moment)
QUALIFY endtime IS NOT NULL
