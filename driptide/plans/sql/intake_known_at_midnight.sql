WITH given AS (
    SELECT *, coalesce(storetime < moment::DATE + INTERVAL 1 DAY, false) AS is_known
    FROM $dose_minutes
)
SELECT stay_id, moment::DATE AS chart_date, fsum(ml) AS final_ml,
       fsum(if(is_known, ml, 0)) AS known_ml,
       count(*) FILTER (NOT is_known AND moment IN (starttime, moment::DATE)) AS n_late,
       date_trunc('minute', max(storetime)) AS settled_at
FROM given
GROUP BY stay_id, chart_date
