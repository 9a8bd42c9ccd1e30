WITH charted AS (
    SELECT 'inputevents' AS source_table, subject_id, hadm_id, stay_id, starttime AS moment
    FROM inputevents
    UNION ALL SELECT 'outputevents', subject_id, hadm_id, stay_id, charttime FROM outputevents
    UNION ALL SELECT 'chartevents', subject_id, hadm_id, stay_id, charttime FROM chartevents
)
SELECT source_table,
       CASE WHEN stay.stay_id IS NULL THEN 'no_stay'
            WHEN charted.subject_id IS DISTINCT FROM stay.subject_id
              OR charted.hadm_id IS DISTINCT FROM stay.hadm_id THEN 'ids_differ'
            WHEN moment IS NULL THEN 'no_time'
            WHEN moment < intime THEN 'before_stay'
            WHEN moment > outtime THEN 'after_stay'
            ELSE 'ok' END AS finding,
       count(*) AS n_rows, count(DISTINCT charted.stay_id) AS n_stays
FROM charted LEFT JOIN icustays AS stay ON stay.stay_id = charted.stay_id
GROUP BY ALL
