SELECT *, unnest(range(starttime, endtime, INTERVAL 1 MINUTE)) AS moment, rate / 60 AS ml
FROM $doses
