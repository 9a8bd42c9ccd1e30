WITH spreads AS (
    SELECT stay_id, moment AS ends, sum(volume) AS volume,
           coalesce(lag(moment) OVER (PARTITION BY stay_id ORDER BY moment),
                    moment - INTERVAL 1 HOUR) AS begins
    FROM $outputs
    GROUP BY stay_id, moment
), bounds AS (
    SELECT stay_id, unnest([starttime, endtime]) AS moment FROM $doses
    UNION
    SELECT stay_id, unnest([begins, ends]) FROM spreads
)
SELECT bounds.stay_id, moment AS starttime,
       lead(moment) OVER (PARTITION BY bounds.stay_id ORDER BY moment) AS endtime,
       coalesce(rate, 0) AS intake_rate,
       coalesce(volume * 60 / date_diff('minute', begins, ends), 0) AS output_rate,
       intake_rate - output_rate AS net_rate
FROM bounds
LEFT JOIN $stay_minutes USING (stay_id, moment)
LEFT JOIN spreads ON spreads.stay_id = bounds.stay_id AND begins <= moment AND moment < ends
QUALIFY endtime IS NOT NULL
