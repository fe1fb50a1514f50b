-- Fact rows whose fuel key is NULL or has no fuel-dimension row.
SELECT reason, count(*) AS fact_rows, sum(net_generation_mwh) AS net_generation_mwh
FROM (
    SELECT CASE WHEN f.fuel_dim_key IS NULL THEN 'null_key' ELSE 'no_dimension_row' END AS reason,
           f.net_generation_mwh
    FROM {{generation_fact}} f
    WHERE f.fuel_dim_key IS NULL
       OR f.fuel_dim_key NOT IN (SELECT fuel_dim_key FROM {{fuel_dimension}}
                                 WHERE fuel_dim_key IS NOT NULL)
)
GROUP BY reason
