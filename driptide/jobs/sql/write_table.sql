SELECT * FROM $read_events
