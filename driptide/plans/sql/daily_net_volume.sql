SELECT *, sum(net_ml) OVER (PARTITION BY stay_id ORDER BY chart_date) AS cumulative_net_ml
FROM (SELECT stay_id, moment::DATE AS chart_date, fsum(intake) AS intake_ml,
             fsum(output) AS output_ml, fsum(intake - output) AS net_ml
      FROM $flows
      GROUP BY ALL)
