SELECT stay_id, moment, ml AS intake, 0::DOUBLE AS output FROM $dose_minutes
UNION ALL
SELECT stay_id, moment, 0, volume FROM $outputs
