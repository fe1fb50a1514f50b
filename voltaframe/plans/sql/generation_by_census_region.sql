-- Monthly generation and plant count per census region and fuel category.
SELECT report_date,
    CASE WHEN state IN ('ME', 'NH', 'VT', 'MA', 'RI', 'CT') THEN 'New England'
         WHEN state IN ('NY', 'NJ', 'PA') THEN 'Mid-Atlantic'
         WHEN state IN ('OH', 'MI', 'IN', 'WI', 'IL', 'MN', 'IA', 'MO', 'ND', 'SD', 'NE', 'KS')
             THEN 'Midwest'
         WHEN state IN ('DE', 'MD', 'DC', 'VA', 'WV', 'KY', 'TN', 'NC', 'SC', 'GA', 'FL', 'AL',
                        'MS', 'AR', 'LA') THEN 'South'
         WHEN state IN ('MT', 'ID', 'WY', 'CO', 'NM', 'AZ', 'UT', 'NV', 'WA', 'OR', 'CA', 'AK',
                        'HI') THEN 'West'
         ELSE 'Other' END AS census_region,
    fuel_category,
    sum(total_net_generation_mwh) AS generation_mwh,
    count(DISTINCT plant_id_eia) AS plant_count
FROM {{monthly_generation_summary}}
GROUP BY 1, 2, 3
