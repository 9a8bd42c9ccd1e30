WITH given AS (SELECT stay_id, starttime, sum(amount) AS bolus_ml FROM $boluses GROUP BY ALL),
pressures AS (
    SELECT stay_id, charttime, avg(valuenum) AS pressure
    FROM chartevents JOIN d_items USING (itemid)
    WHERE item_group = 'Mean pressure' AND valuenum BETWEEN 20 AND 200
    GROUP BY ALL
)
SELECT stay_id, starttime, bolus_ml,
       arg_max(pressure, charttime)
           FILTER (charttime BETWEEN starttime - INTERVAL 2 HOUR AND starttime) AS pressure_before,
       arg_min(pressure, charttime)
           FILTER (charttime BETWEEN starttime + INTERVAL 1 HOUR
                                 AND starttime + INTERVAL 3 HOUR) AS pressure_after,
       pressure_after >= 1.1 * pressure_before - 1e-6 AS responded
FROM given LEFT JOIN pressures USING (stay_id)
GROUP BY stay_id, starttime, bolus_ml
