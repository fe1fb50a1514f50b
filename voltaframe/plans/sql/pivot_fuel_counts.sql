-- Row counts of combined generation per state, one column per fuel category.
SELECT state,
    sum(CASE WHEN fuel_category = 'Coal' THEN 1 ELSE 0 END) AS coal,
    sum(CASE WHEN fuel_category = 'Natural Gas' THEN 1 ELSE 0 END) AS natural_gas,
    sum(CASE WHEN fuel_category = 'Nuclear' THEN 1 ELSE 0 END) AS nuclear,
    sum(CASE WHEN fuel_category = 'Oil' THEN 1 ELSE 0 END) AS oil,
    sum(CASE WHEN fuel_category = 'Hydro' THEN 1 ELSE 0 END) AS hydro,
    sum(CASE WHEN fuel_category = 'Wind' THEN 1 ELSE 0 END) AS wind,
    sum(CASE WHEN fuel_category = 'Solar' THEN 1 ELSE 0 END) AS solar,
    sum(CASE WHEN fuel_category = 'Geothermal' THEN 1 ELSE 0 END) AS geothermal,
    sum(CASE WHEN fuel_category = 'Biomass' THEN 1 ELSE 0 END) AS biomass,
    sum(CASE WHEN fuel_category = 'Other' THEN 1 ELSE 0 END) AS other,
    sum(CASE WHEN fuel_category = 'Unknown' THEN 1 ELSE 0 END) AS unknown
FROM {{combine_generation}}
GROUP BY state
