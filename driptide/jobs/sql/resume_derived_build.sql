SELECT table_name, if(table_name = 'fluid_rates', 'kept', 'written') AS outcome,
       n_rows, n_series, total_sum
FROM $build_derived_tables
