-- Yearly generation of each state by the classes that the fuel dimension gives each fact row.
WITH classes AS (
    SELECT fuel_dim_key, any_value(carbon_intensity) AS carbon_intensity, any_value(dispatchability) AS dispatchability
    FROM {{fuel_dimension}} GROUP BY ALL
), totals AS (
    SELECT p.state, CAST(year(report_date) AS INTEGER) AS report_year,
           CASE WHEN f.fuel_dim_key IS NULL THEN 'Unknown Carbon' ELSE carbon_intensity END AS carbon_intensity,
           CASE WHEN f.fuel_dim_key IS NULL THEN 'Unknown' ELSE dispatchability END AS dispatchability,
           sum(net_generation_mwh) AS net_generation_mwh
    FROM {{generation_fact}} f LEFT JOIN {{plant_dimension}} p USING (plant_id_eia)
    LEFT JOIN classes c ON c.fuel_dim_key = f.fuel_dim_key GROUP BY ALL
)
SELECT *, net_generation_mwh / nullif(sum(net_generation_mwh) OVER (PARTITION BY state, report_year), 0) AS pct_of_state_generation
FROM totals
