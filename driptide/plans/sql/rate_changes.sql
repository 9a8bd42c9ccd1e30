SELECT * RENAME (rate AS rate_change) FROM $net_deltas
