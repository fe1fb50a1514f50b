-- Both staged feeds stacked by name; regular rows carry a NULL unit id.
SELECT plant_id_eia, generator_composite_id, report_date, report_year, report_month,
       report_month_start, plant_name_eia, state, county, city, plant_latitude, plant_longitude,
       timezone, energy_source_code, fuel_type_code_pudl, fuel_type_code_agg, prime_mover_code,
       fuel_category, net_generation_mwh, fuel_consumed_mmbtu,
       fuel_consumed_for_electricity_mmbtu, fuel_consumed_units,
       fuel_consumed_for_electricity_units, fuel_mmbtu_per_unit, data_maturity,
       generation_source, CAST(NULL AS VARCHAR) AS nuclear_unit_id
FROM {{stage_generation}}
UNION ALL
SELECT plant_id_eia, generator_composite_id, report_date, report_year, report_month,
       report_month_start, plant_name_eia, state, county, city, plant_latitude, plant_longitude,
       timezone, energy_source_code, fuel_type_code_pudl, fuel_type_code_agg, prime_mover_code,
       fuel_category, net_generation_mwh, fuel_consumed_mmbtu,
       fuel_consumed_for_electricity_mmbtu, fuel_consumed_units,
       fuel_consumed_for_electricity_units, fuel_mmbtu_per_unit, data_maturity,
       generation_source, nuclear_unit_id
FROM {{stage_generation_nuclear}}
