WITH cohort AS (
    SELECT stay_id, intime, intime + INTERVAL 48 HOUR AS landmark,
           ceil(date_diff('minute', landmark, coalesce(dischtime, TIMESTAMP '2025-01-01')) / 1440)::INT
               AS follow_up_day,
           CASE WHEN dischtime IS NULL THEN 'censored'
                WHEN hospital_expire_flag = 1 THEN 'died'
                WHEN hospital_expire_flag = 0 THEN 'discharged'
                ELSE 'censored' END AS outcome
    FROM $arrivals JOIN admissions USING (hadm_id)
    WHERE outtime >= landmark
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime, stay_id) = 1
), gains AS (
    SELECT stay_id, fsum(intake - output) AS ml
    FROM cohort JOIN $flows USING (stay_id)
    WHERE moment >= intime AND moment < landmark
    GROUP BY ALL
), days AS (
    SELECT if(ml > 0.001, 'positive', 'negative') AS balance, follow_up_day, count(*) AS n_ended,
           count(*) FILTER (outcome = 'died') AS n_died,
           count(*) FILTER (outcome = 'discharged') AS n_discharged,
           count(*) FILTER (outcome = 'censored') AS n_censored
    FROM cohort LEFT JOIN gains USING (stay_id)
    WHERE follow_up_day > 0
    GROUP BY ALL
), exposed AS (
    SELECT balance, follow_up_day,
           (sum(n_ended) OVER (PARTITION BY balance ORDER BY follow_up_day DESC))::BIGINT AS n_at_risk,
           n_died, n_discharged, n_censored
    FROM days
), staying AS (
    SELECT *, product(1 - (n_died + n_discharged) / n_at_risk) OVER so_far AS still_in,
           coalesce(product(1 - (n_died + n_discharged) / n_at_risk)
                    OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS was_in
    FROM exposed
    WINDOW so_far AS (PARTITION BY balance ORDER BY follow_up_day)
)
SELECT * EXCLUDE (was_in),
       sum(was_in * n_died / n_at_risk) OVER so_far AS death_incidence,
       sum(was_in * n_discharged / n_at_risk) OVER so_far AS discharge_incidence
FROM staying
WINDOW so_far AS (PARTITION BY balance ORDER BY follow_up_day)
