SELECT subject_id, hadm_id, stay_id, starttime, endtime, category, rate, rate * hours AS amount
FROM $segment_hours
UNPIVOT (rate FOR category IN (
           blood_products, bolus, colloids, crystalloids, drips, enteral_nutrition,
           oral_gastric_intake, parenteral_nutrition, supplements))
WHERE hours > 0 AND abs(rate * hours) >= 1e-6
