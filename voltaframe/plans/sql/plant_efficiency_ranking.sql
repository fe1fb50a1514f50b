-- The fifty groups with the lowest mean heat rate over the last twelve months.
SELECT plant_name_eia, state, fuel_category, avg(heat_rate_btu_per_kwh) AS avg_heat_rate,
       sum(total_net_generation_mwh) AS total_generation_mwh,
       avg(avg_fuel_mmbtu_per_unit) AS avg_fuel_quality
FROM {{monthly_generation_summary}}
WHERE report_date >= DATE '2024-07-01' AND heat_rate_btu_per_kwh IS NOT NULL
  AND total_net_generation_mwh > 1000
GROUP BY plant_name_eia, state, fuel_category
HAVING count(*) >= 6
ORDER BY avg_heat_rate, plant_name_eia NULLS LAST, state NULLS LAST, fuel_category NULLS LAST
LIMIT 50
