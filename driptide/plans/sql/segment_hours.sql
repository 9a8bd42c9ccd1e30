SELECT *, date_diff('minute', starttime, endtime) / 60 AS hours FROM $fluid_rates
