-- Regular generation rows with non-negative generation, plant attributes and derived fields.
SELECT
    g.plant_id_eia, g.report_date, p.plant_name_eia, p.state, p.county, p.city,
    p.latitude AS plant_latitude, p.longitude AS plant_longitude, p.timezone,
    g.energy_source_code, g.fuel_type_code_pudl, g.fuel_type_code_agg, g.prime_mover_code,
    g.net_generation_mwh, g.fuel_consumed_mmbtu, g.fuel_consumed_for_electricity_mmbtu,
    g.fuel_consumed_units, g.fuel_consumed_for_electricity_units, g.fuel_mmbtu_per_unit,
    g.data_maturity,
    CAST(year(g.report_date) AS INTEGER) AS report_year,
    CAST(month(g.report_date) AS INTEGER) AS report_month,
    CAST(date_trunc('month', g.report_date) AS DATE) AS report_month_start,
    CASE g.fuel_type_code_pudl
        WHEN 'coal' THEN 'Coal' WHEN 'gas' THEN 'Natural Gas' WHEN 'nuclear' THEN 'Nuclear'
        WHEN 'oil' THEN 'Oil' WHEN 'hydro' THEN 'Hydro' WHEN 'wind' THEN 'Wind'
        WHEN 'solar' THEN 'Solar' WHEN 'geothermal' THEN 'Geothermal' WHEN 'waste' THEN 'Biomass'
        WHEN 'other' THEN 'Other' ELSE 'Unknown' END AS fuel_category,
    CAST(g.plant_id_eia AS VARCHAR) || '_' || g.energy_source_code || '_' || g.prime_mover_code
        AS generator_composite_id,
    'regular' AS generation_source
FROM generation_fuel g
LEFT JOIN plants p ON g.plant_id_eia = p.plant_id_eia
WHERE g.net_generation_mwh IS NOT NULL AND g.net_generation_mwh >= 0
