-- Every registered plant with its generation span, sorted fuel list and classes.
SELECT p.*,
    coalesce(a.first_date, DATE '1900-01-01') AS first_generation_date,
    coalesce(a.last_date, DATE '1900-01-01') AS last_generation_date,
    CAST(coalesce(a.n_fuels, 0) AS BIGINT) AS fuel_types_count,
    coalesce(a.fuels, CAST([] AS VARCHAR[])) AS fuel_types_list,
    CASE WHEN a.n_fuels > 3 THEN 'Multi-Fuel' WHEN a.n_fuels = 1 THEN 'Single-Fuel'
         WHEN a.n_fuels IN (2, 3) THEN 'Dual/Triple-Fuel' ELSE 'No Generation Data' END
        AS plant_fuel_classification,
    CASE WHEN p.state IN ('ME', 'NH', 'VT', 'MA', 'RI', 'CT') THEN 'New England'
         WHEN p.state IN ('NY', 'NJ', 'PA') THEN 'Mid-Atlantic'
         WHEN p.state IN ('OH', 'MI', 'IN', 'WI', 'IL', 'MN', 'IA', 'MO', 'ND', 'SD', 'NE', 'KS')
             THEN 'Midwest'
         WHEN p.state IN ('DE', 'MD', 'DC', 'VA', 'WV', 'KY', 'TN', 'NC', 'SC', 'GA', 'FL', 'AL',
                          'MS', 'AR', 'LA') THEN 'South'
         WHEN p.state IN ('MT', 'ID', 'WY', 'CO', 'NM', 'AZ', 'UT', 'NV', 'WA', 'OR', 'CA', 'AK',
                          'HI') THEN 'West'
         ELSE 'Other' END AS census_region
FROM plants p
LEFT JOIN (
    SELECT plant_id_eia, min(report_date) AS first_date, max(report_date) AS last_date,
           count(DISTINCT fuel_type_code_pudl) AS n_fuels,
           list_sort(list(DISTINCT fuel_type_code_pudl)
                     FILTER (WHERE fuel_type_code_pudl IS NOT NULL)) AS fuels
    FROM {{combine_generation}} GROUP BY plant_id_eia
) a ON p.plant_id_eia = a.plant_id_eia
