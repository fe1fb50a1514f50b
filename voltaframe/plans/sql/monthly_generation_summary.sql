-- Monthly totals per plant, place and fuel with counts, coordinates, heat rate and month length.
SELECT report_date, report_year, report_month, report_month_start, state, county, city,
    plant_id_eia, plant_name_eia, fuel_category, fuel_type_code_agg, energy_source_code,
    prime_mover_code,
    sum(net_generation_mwh) AS total_net_generation_mwh,
    sum(fuel_consumed_mmbtu) AS total_fuel_consumed_mmbtu,
    sum(fuel_consumed_for_electricity_mmbtu) AS total_fuel_consumed_for_electricity_mmbtu,
    sum(fuel_consumed_units) AS total_fuel_consumed_units,
    sum(fuel_consumed_for_electricity_units) AS total_fuel_consumed_for_electricity_units,
    CASE WHEN sum(fuel_consumed_units) > 0
         THEN sum(fuel_mmbtu_per_unit * fuel_consumed_units) / sum(fuel_consumed_units)
         END AS avg_fuel_mmbtu_per_unit,
    count(DISTINCT generator_composite_id) AS generator_count,
    count(DISTINCT nuclear_unit_id) AS nuclear_unit_count,
    count(*) AS record_count,
    count(*) FILTER (WHERE data_maturity = 'final') AS final_records,
    count(*) FILTER (WHERE data_maturity IS NOT NULL AND data_maturity <> 'final')
        AS provisional_records,
    min(plant_latitude) AS plant_latitude,
    min(plant_longitude) AS plant_longitude,
    CASE WHEN sum(net_generation_mwh) > 0 AND sum(fuel_consumed_for_electricity_mmbtu) > 0
         THEN sum(fuel_consumed_for_electricity_mmbtu) * 1e6 / (sum(net_generation_mwh) * 1e3)
         END AS heat_rate_btu_per_kwh,
    CAST(day(last_day(report_month_start)) AS INTEGER) AS days_in_month
FROM {{combine_generation}}
GROUP BY ALL
