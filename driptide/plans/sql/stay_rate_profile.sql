SELECT stay_id, count(*) AS n_minutes, count(*) FILTER (n_running = 0) AS idle_minutes,
       favg(rate) AS mean_rate, list_sort(list(rate))[(count(*) + 1) // 2] AS median_rate,
       peak_rate, min(moment) FILTER (rate >= peak_rate - 1e-6) AS peak_time,
       max(n_running) AS max_running
FROM (SELECT *, max(rate) OVER (PARTITION BY stay_id) AS peak_rate FROM $every_minute)
GROUP BY stay_id, peak_rate
