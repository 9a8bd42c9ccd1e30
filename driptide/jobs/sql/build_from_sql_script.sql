SELECT 'fluid_rates' AS table_name, * RENAME (total_rate AS total) FROM $fluid_rates
UNION ALL
SELECT 'fluid_amounts', * FROM $fluid_amounts
