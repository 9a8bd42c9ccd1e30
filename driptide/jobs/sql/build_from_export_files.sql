WITH inputevents AS MATERIALIZED (SELECT * FROM $load_export_lines WHERE line_status = 'ok')
SELECT * FROM $fluid_amounts
