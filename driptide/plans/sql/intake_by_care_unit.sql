WITH moves AS (
    SELECT stay_id, date_trunc('minute', intime) AS moved, careunit AS unit
    FROM transfers
    WHERE intime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stay_id, moved ORDER BY transfer_id DESC) = 1
)
SELECT coalesce(unit, 'unknown') AS careunit, moment::DATE AS chart_date, category,
       fsum(ml) AS total_ml, count(DISTINCT given.stay_id) AS n_stays
FROM $dose_minutes AS given
ASOF LEFT JOIN moves ON moves.stay_id = given.stay_id AND moment >= moved
GROUP BY ALL
