WITH scenarios AS (SELECT *, unnest([15, 30, 60, 120]) AS spread_minutes FROM $doses),
flows AS (
    SELECT stay_id, spread_minutes, if(was_spread, amount * 60 / spread_minutes, rate) AS flow,
           unnest(range(starttime, if(was_spread, starttime + to_minutes(spread_minutes), endtime),
                        INTERVAL 1 MINUTE)) AS moment
    FROM scenarios
)
SELECT stay_id, spread_minutes, max(flow) AS peak_rate, count(*) AS active_minutes,
       fsum(flow) / 60 AS total_ml
FROM (SELECT stay_id, spread_minutes, moment, sum(flow) AS flow FROM flows GROUP BY ALL)
GROUP BY ALL
