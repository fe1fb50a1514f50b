-- The five summed fact measures as long rows of measure name and value (NULL kept).
SELECT plant_id_eia, report_date, fuel_dim_key, measure, value
FROM (SELECT plant_id_eia, report_date, fuel_dim_key, net_generation_mwh, fuel_consumed_mmbtu,
             fuel_consumed_for_electricity_mmbtu, fuel_consumed_units,
             fuel_consumed_for_electricity_units FROM {{generation_fact}})
UNPIVOT INCLUDE NULLS (value FOR measure IN (net_generation_mwh, fuel_consumed_mmbtu,
    fuel_consumed_for_electricity_mmbtu, fuel_consumed_units, fuel_consumed_for_electricity_units))
