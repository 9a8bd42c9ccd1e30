WITH corrected AS $merge_corrections,
both_versions AS (
    SELECT stay_id, moment, ml AS before, 0::DOUBLE AS after FROM $dose_minutes
    UNION ALL
    SELECT stay_id, moment, 0, ml
    FROM (WITH inputevents AS (SELECT * FROM corrected) SELECT * FROM $dose_minutes)
)
SELECT stay_id, moment::DATE AS chart_date, fsum(before) AS before_ml, fsum(after) AS after_ml
FROM both_versions
GROUP BY stay_id, chart_date
HAVING abs(after_ml - before_ml) > 0.001
