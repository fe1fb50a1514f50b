-- Generation per plant, month and fuel key with ratios, counts and shares of plant and state totals.
WITH keyed AS (
    SELECT *, fuel_type_code_pudl || '|' || energy_source_code || '|' || prime_mover_code
              AS fuel_dim_key
    FROM {{combine_generation}}
), facts AS (
    SELECT plant_id_eia, report_date, fuel_dim_key,
        sum(net_generation_mwh) AS net_generation_mwh,
        sum(fuel_consumed_mmbtu) AS fuel_consumed_mmbtu,
        sum(fuel_consumed_for_electricity_mmbtu) AS fuel_consumed_for_electricity_mmbtu,
        sum(fuel_consumed_units) AS fuel_consumed_units,
        sum(fuel_consumed_for_electricity_units) AS fuel_consumed_for_electricity_units,
        CASE WHEN sum(fuel_consumed_units) > 0
             THEN sum(fuel_mmbtu_per_unit * fuel_consumed_units) / sum(fuel_consumed_units)
             END AS avg_fuel_mmbtu_per_unit,
        CASE WHEN sum(net_generation_mwh) > 0 AND sum(fuel_consumed_for_electricity_mmbtu) > 0
             THEN sum(fuel_consumed_for_electricity_mmbtu) * 1e6 / (sum(net_generation_mwh) * 1e3)
             END AS heat_rate_btu_per_kwh,
        count(DISTINCT generator_composite_id) AS generator_count,
        count(DISTINCT nuclear_unit_id) AS nuclear_unit_count,
        count(*) FILTER (WHERE data_maturity = 'final') AS final_records,
        count(*) FILTER (WHERE data_maturity IS NOT NULL AND data_maturity <> 'final')
            AS provisional_records,
        count(*) AS total_records
    FROM keyed GROUP BY plant_id_eia, report_date, fuel_dim_key
), placed AS (
    SELECT f.*, p.state FROM facts f LEFT JOIN plants p ON f.plant_id_eia = p.plant_id_eia
)
SELECT plant_id_eia, report_date, fuel_dim_key, net_generation_mwh, fuel_consumed_mmbtu,
    fuel_consumed_for_electricity_mmbtu, fuel_consumed_units, fuel_consumed_for_electricity_units,
    avg_fuel_mmbtu_per_unit, heat_rate_btu_per_kwh, generator_count, nuclear_unit_count,
    final_records, provisional_records, total_records,
    net_generation_mwh / nullif(sum(net_generation_mwh)
        OVER (PARTITION BY plant_id_eia, report_date), 0) AS pct_of_plant_generation,
    net_generation_mwh / nullif(sum(net_generation_mwh)
        OVER (PARTITION BY state, report_date), 0) AS pct_of_state_generation
FROM placed
