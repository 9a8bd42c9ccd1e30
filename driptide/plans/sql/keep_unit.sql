SELECT * FROM $read_events WHERE amountuom = 'ml'
