SELECT stay_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM inputevents
WHERE stay_id IS NOT NULL
GROUP BY stay_id
QUALIFY approx_rows * 500 >= total_rows
