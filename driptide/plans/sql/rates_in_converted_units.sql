WITH converted AS (
    SELECT * REPLACE (
        'ml' AS amountuom,
        amount * if(lower(trim(amountuom, ' ')) = 'l', 1000, 1) AS amount,
        rate * CASE lower(trim(rateuom, ' '))
                   WHEN 'ml/hour' THEN 1
                   WHEN 'ml/min' THEN 60
                   WHEN 'ml/kg/hour' THEN if(patientweight > 0, patientweight, NULL) END AS rate)
    FROM inputevents
    WHERE lower(trim(amountuom, ' ')) IN ('ml', 'l')
)
SELECT * FROM (WITH inputevents AS (SELECT * FROM converted) SELECT * FROM $category_segments)
