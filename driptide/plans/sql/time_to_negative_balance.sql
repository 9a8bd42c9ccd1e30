WITH days AS $daily_net_volume,
marked AS (
    SELECT today.*, today.net_ml < -1e-6 AND tomorrow.net_ml < -1e-6 AS turns
    FROM days AS today
    LEFT JOIN days AS tomorrow
           ON tomorrow.stay_id = today.stay_id AND tomorrow.chart_date = today.chart_date + 1
), turned AS (SELECT *, min(chart_date) FILTER (turns) OVER (PARTITION BY stay_id) AS turn FROM marked)
SELECT stay_id, min(chart_date) AS first_date, turn AS turn_date, turn - first_date AS days_to_turn,
       sum(if(chart_date < turn, net_ml, 0)) FILTER (turn IS NOT NULL) AS gained_ml
FROM turned
GROUP BY stay_id, turn
