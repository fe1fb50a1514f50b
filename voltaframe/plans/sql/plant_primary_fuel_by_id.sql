-- Each plant's largest fuel key by positive generation, with its source type and share.
WITH per_key AS (
    SELECT plant_id_eia, fuel_dim_key, sum(net_generation_mwh) AS g
    FROM {{generation_fact}} WHERE net_generation_mwh > 0
    GROUP BY plant_id_eia, fuel_dim_key
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id_eia
                                 ORDER BY g DESC, fuel_dim_key NULLS LAST) AS rn,
           sum(g) OVER (PARTITION BY plant_id_eia) AS total
    FROM per_key
), types AS (SELECT DISTINCT fuel_dim_key, fuel_source_type FROM {{fuel_dimension}})
SELECT r.plant_id_eia, r.fuel_dim_key AS primary_fuel_dim_key,
       t.fuel_source_type AS primary_fuel_source_type, r.g AS primary_fuel_generation_mwh,
       r.g / r.total AS primary_fuel_share
FROM ranked r LEFT JOIN types t ON t.fuel_dim_key = r.fuel_dim_key
WHERE r.rn = 1
