-- Null-safe fuel difference and sum, zero-safe fuel per generation ratio.
SELECT plant_id_eia, report_date, energy_source_code, prime_mover_code,
       coalesce(fuel_consumed_mmbtu, 0) - coalesce(fuel_consumed_for_electricity_mmbtu, 0)
           AS non_electric_fuel_mmbtu,
       coalesce(fuel_consumed_units, 0) + coalesce(fuel_consumed_for_electricity_units, 0)
           AS total_fuel_units,
       fuel_consumed_for_electricity_mmbtu / nullif(net_generation_mwh, 0) AS mmbtu_per_mwh
FROM generation_fuel
