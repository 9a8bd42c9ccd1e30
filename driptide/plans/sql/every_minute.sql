WITH spans AS (SELECT stay_id, min(starttime) AS begins, max(endtime) AS ends FROM $doses GROUP BY 1),
grid AS (SELECT stay_id, unnest(range(begins, ends, INTERVAL 1 MINUTE)) AS moment FROM spans)
SELECT stay_id, moment, coalesce(rate, 0) AS rate, coalesce(n_running, 0) AS n_running
FROM grid LEFT JOIN $stay_minutes USING (stay_id, moment)
