WITH compared AS (
    SELECT *, max(endtime) OVER (PARTITION BY stay_id) AS last_end,
           greatest(abs(blood_products - lag(blood_products) OVER stay),
                    abs(bolus - lag(bolus) OVER stay),
                    abs(colloids - lag(colloids) OVER stay),
                    abs(crystalloids - lag(crystalloids) OVER stay),
                    abs(drips - lag(drips) OVER stay),
                    abs(enteral_nutrition - lag(enteral_nutrition) OVER stay),
                    abs(oral_gastric_intake - lag(oral_gastric_intake) OVER stay),
                    abs(parenteral_nutrition - lag(parenteral_nutrition) OVER stay),
                    abs(supplements - lag(supplements) OVER stay)) AS change
    FROM $category_segments
    WINDOW stay AS (PARTITION BY stay_id ORDER BY starttime)
)
SELECT * EXCLUDE (last_end, change)
         REPLACE (coalesce(lead(starttime) OVER stay, last_end) AS endtime)
FROM compared
WHERE change IS NULL OR change >= 1e-6
WINDOW stay AS (PARTITION BY stay_id ORDER BY starttime)
