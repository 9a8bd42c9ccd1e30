SELECT *, EXISTS (
    SELECT 1
    FROM $usable_rows AS late
    WHERE (storetime IS NULL OR storetime >= TIMESTAMP '2024-12-01')
      AND late.subject_id IS NOT DISTINCT FROM amounts.subject_id
      AND late.hadm_id IS NOT DISTINCT FROM amounts.hadm_id
      AND late.stay_id IS NOT DISTINCT FROM amounts.stay_id
) AS rebuilt
FROM $fluid_amounts AS amounts
