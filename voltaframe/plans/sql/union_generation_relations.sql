-- Both generation sources aligned by column name with a source column.
SELECT plant_id_eia, report_date, energy_source_code, fuel_type_code_pudl, fuel_type_code_agg,
       prime_mover_code, data_maturity, net_generation_mwh, fuel_consumed_mmbtu,
       fuel_consumed_for_electricity_mmbtu, fuel_consumed_units,
       fuel_consumed_for_electricity_units, fuel_mmbtu_per_unit,
       CAST(NULL AS VARCHAR) AS nuclear_unit_id, 'generation_fuel' AS source_relation
FROM generation_fuel
UNION ALL
SELECT plant_id_eia, report_date, energy_source_code, fuel_type_code_pudl, fuel_type_code_agg,
       prime_mover_code, data_maturity, net_generation_mwh, fuel_consumed_mmbtu,
       fuel_consumed_for_electricity_mmbtu, fuel_consumed_units,
       fuel_consumed_for_electricity_units, fuel_mmbtu_per_unit, nuclear_unit_id,
       'generation_fuel_nuclear' AS source_relation
FROM generation_fuel_nuclear
