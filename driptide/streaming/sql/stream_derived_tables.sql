SELECT * FROM $fluid_rates
