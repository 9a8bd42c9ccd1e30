SELECT CASE WHEN amountuom IS DISTINCT FROM 'ml' THEN 'other_unit'
            WHEN ordercategoryname IS NULL THEN 'no_category'
            WHEN ordercategoryname = '16-Pre Admission/Non-ICU' THEN 'pre_admission'
            WHEN ordercategorydescription = 'Bolus'
                THEN if(amount IS NULL, 'bolus_without_amount', 'used_bolus')
            ELSE if(rate IS NULL, 'no_rate', 'used_infusion') END AS outcome,
       amountuom, count(*) AS n_rows, count(DISTINCT stay_id) AS n_stays,
       sum(amount) FILTER (isfinite(amount)) AS amount_sum,
       count(*) / sum(count(*)) OVER () AS row_share
FROM inputevents
GROUP BY outcome, amountuom
