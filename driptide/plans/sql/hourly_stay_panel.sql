WITH hours AS (
    SELECT stay_id, unnest(range(intime, coalesce(outtime, last_end), INTERVAL 1 HOUR)) AS hour_start
    FROM $arrivals
    LEFT JOIN (SELECT stay_id, max(endtime) AS last_end FROM $doses GROUP BY 1) USING (stay_id)
), minutes AS (
    SELECT *, unnest(range(hour_start, hour_start + INTERVAL 1 HOUR, INTERVAL 1 MINUTE)) AS moment
    FROM hours
), volumes AS (
    SELECT stay_id, hour_start,
           coalesce(fsum(intake), 0) AS intake_ml, coalesce(fsum(output), 0) AS output_ml
    FROM minutes LEFT JOIN $flows USING (stay_id, moment)
    GROUP BY ALL
), measured AS (
    SELECT stay_id, item_group, date_trunc('minute', charttime) AS taken, avg(valuenum) AS level
    FROM chartevents JOIN d_items USING (itemid)
    WHERE valuenum > 0 AND valuenum < 300
    GROUP BY ALL
), newest AS (
    SELECT stay_id, hour_start,
           arg_max(level, taken) FILTER (item_group = 'Mean pressure') AS mean_pressure,
           arg_max(level, taken) FILTER (item_group = 'Heart rate') AS heart_rate,
           arg_max(level, taken) FILTER (item_group = 'Lactate') AS lactate
    FROM hours JOIN measured USING (stay_id)
    WHERE taken >= hour_start - INTERVAL 23 HOUR AND taken < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
), supported AS (
    SELECT DISTINCT stay_id, hour_start, true AS is_supported
    FROM hours JOIN inputevents USING (stay_id) JOIN d_items USING (itemid)
    WHERE item_group = 'Vasopressor' AND isfinite(rate) AND rate > 0
      AND date_trunc('minute', starttime) < date_trunc('minute', endtime)
      AND starttime < hour_start + INTERVAL 1 HOUR AND date_trunc('minute', endtime) > hour_start
), placed AS (
    SELECT stay_id, hour_start, careunit AS unit
    FROM hours JOIN transfers USING (stay_id)
    WHERE date_trunc('minute', intime) <= hour_start
    QUALIFY row_number() OVER (PARTITION BY stay_id, hour_start
                               ORDER BY date_trunc('minute', intime) DESC, transfer_id DESC) = 1
)
SELECT stay_id, hour_start, coalesce(unit, 'unknown') AS careunit, intake_ml, output_ml,
       sum(intake_ml - output_ml) OVER (PARTITION BY stay_id ORDER BY hour_start) AS cumulative_net_ml,
       mean_pressure, heart_rate, lactate, coalesce(is_supported, false) AS on_vasopressor
FROM volumes
LEFT JOIN newest USING (stay_id, hour_start)
LEFT JOIN supported USING (stay_id, hour_start)
LEFT JOIN placed USING (stay_id, hour_start)
