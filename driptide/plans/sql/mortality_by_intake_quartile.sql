WITH cohort AS (
    SELECT admission_type, hospital_expire_flag AS died, stay_id, total_ml
    FROM admissions JOIN $arrivals USING (hadm_id) JOIN $first_day_intake USING (stay_id)
    WHERE hospital_expire_flag IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY intime, stay_id) = 1
), ranked AS (
    SELECT own.*, count(*) AS n,
           count(*) FILTER (if(abs(other.total_ml - own.total_ml) <= 1e-6,
                               other.stay_id <= own.stay_id,
                               other.total_ml < own.total_ml)) AS r
    FROM cohort AS own
    JOIN cohort AS other ON own.admission_type IS NOT DISTINCT FROM other.admission_type
    GROUP BY ALL
)
SELECT admission_type, ceil(4 * r / n)::INTEGER AS quartile, count(*) AS n_stays,
       sum(died)::BIGINT AS n_deaths, avg(died) AS death_share, avg(total_ml) AS mean_ml
FROM ranked
GROUP BY ALL
