-- Plants in the state box with total positive generation and their largest fuel's source type.
WITH pairs AS (
    SELECT d.plant_name_eia, d.latitude, d.longitude, f.fuel_dim_key, f.net_generation_mwh
    FROM {{plant_dimension}} d JOIN {{generation_fact}} f ON d.plant_id_eia = f.plant_id_eia
    WHERE d.latitude BETWEEN 36.970298 AND 42.508481
      AND d.longitude BETWEEN -91.513079 AND -87.019935
      AND f.net_generation_mwh > 0
), totals AS (
    SELECT plant_name_eia, latitude, longitude, sum(net_generation_mwh) AS total
    FROM pairs GROUP BY ALL
), fuel_sums AS (
    SELECT plant_name_eia, fuel_dim_key, sum(net_generation_mwh) AS g
    FROM pairs GROUP BY plant_name_eia, fuel_dim_key
), by_fuel AS (
    SELECT *, row_number() OVER (PARTITION BY plant_name_eia
                                 ORDER BY g DESC, fuel_dim_key NULLS LAST) AS rn
    FROM fuel_sums
), types AS (
    SELECT DISTINCT fuel_dim_key, fuel_source_type FROM {{fuel_dimension}}
)
SELECT t.plant_name_eia, t.latitude AS pp_latitude, t.longitude AS pp_longitude,
       t.total AS total_net_generation_mwh, ty.fuel_source_type AS primary_fuel_source_type
FROM totals t
LEFT JOIN by_fuel b ON b.plant_name_eia IS NOT DISTINCT FROM t.plant_name_eia AND b.rn = 1
LEFT JOIN types ty ON ty.fuel_dim_key = b.fuel_dim_key
