SELECT * FROM $spread_point_doses WHERE rate IS NOT NULL
