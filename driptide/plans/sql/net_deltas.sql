SELECT subject_id, hadm_id, stay_id, charttime, category, rateuom, sum(rate) AS rate,
       count(*) FILTER (edge = 1) AS n_starts, count(*) FILTER (edge = -1) AS n_ends
FROM $interval_deltas
GROUP BY ALL
