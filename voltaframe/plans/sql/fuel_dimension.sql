-- One row per distinct fuel / source / mover / category combination with its classes.
SELECT
    fuel_type_code_pudl || '|' || energy_source_code || '|' || prime_mover_code AS fuel_dim_key,
    fuel_type_code_pudl, energy_source_code, prime_mover_code, fuel_category,
    CASE WHEN fuel_type_code_pudl IN ('coal', 'gas', 'oil') THEN 'Fossil'
         WHEN fuel_type_code_pudl IN ('wind', 'solar', 'hydro', 'waste') THEN 'Renewable'
         WHEN fuel_type_code_pudl = 'nuclear' THEN 'Nuclear' ELSE 'Other' END AS fuel_source_type,
    CASE WHEN fuel_type_code_pudl = 'coal' THEN 'High Carbon'
         WHEN fuel_type_code_pudl IN ('gas', 'oil') THEN 'Medium Carbon'
         WHEN fuel_type_code_pudl IN ('wind', 'solar', 'hydro', 'nuclear') THEN 'Low/Zero Carbon'
         WHEN fuel_type_code_pudl = 'waste' THEN 'Carbon Neutral'
         ELSE 'Unknown Carbon' END AS carbon_intensity,
    CASE prime_mover_code WHEN 'ST' THEN 'Steam Turbine' WHEN 'GT' THEN 'Gas Turbine'
         WHEN 'IC' THEN 'Internal Combustion' WHEN 'CC' THEN 'Combined Cycle'
         WHEN 'WT' THEN 'Wind Turbine' WHEN 'PV' THEN 'Photovoltaic' WHEN 'HY' THEN 'Hydroelectric'
         ELSE 'Other/Unknown' END AS prime_mover_description,
    CASE WHEN fuel_type_code_pudl IN ('wind', 'solar') THEN 'Variable'
         WHEN fuel_type_code_pudl = 'hydro' THEN 'Semi-Dispatchable'
         WHEN fuel_type_code_pudl IN ('coal', 'gas', 'oil', 'nuclear') THEN 'Dispatchable'
         ELSE 'Unknown' END AS dispatchability
FROM (SELECT DISTINCT fuel_type_code_pudl, energy_source_code, prime_mover_code, fuel_category
      FROM {{combine_generation}})
