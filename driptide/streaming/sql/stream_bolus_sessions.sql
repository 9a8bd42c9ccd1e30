WITH spaced AS (
    SELECT *, starttime > lag(starttime) OVER stay + INTERVAL 3 HOUR AS opens
    FROM $boluses
    WINDOW stay AS (PARTITION BY stay_id ORDER BY starttime)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stay_id ORDER BY starttime) AS session_no
    FROM spaced
)
SELECT stay_id, min(starttime) AS session_start, max(starttime) + INTERVAL 1 HOUR AS session_end,
       count(*) AS n_boluses, sum(amount) AS total_ml
FROM numbered
GROUP BY stay_id, session_no
