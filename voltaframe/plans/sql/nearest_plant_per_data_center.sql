-- Nearest located plant per newest-snapshot data center by planar degree distance (brute force).
WITH dc AS (
    SELECT row_number() OVER () AS rid, * FROM {{restore_data_centers}}
), pl AS (
    SELECT plant_id_eia, latitude, longitude FROM plants
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), ranked AS (
    SELECT dc.rid, pl.plant_id_eia,
           sqrt((pl.latitude - dc.latitude) ^ 2 + (pl.longitude - dc.longitude) ^ 2) AS d,
           row_number() OVER (PARTITION BY dc.rid ORDER BY
               sqrt((pl.latitude - dc.latitude) ^ 2 + (pl.longitude - dc.longitude) ^ 2),
               pl.plant_id_eia) AS rn
    FROM dc JOIN pl ON dc.latitude IS NOT NULL AND dc.longitude IS NOT NULL
)
SELECT dc.name AS data_center_name, dc.address, dc.latitude, dc.longitude,
       r.plant_id_eia AS nearest_plant_id_eia, round(r.d * 69, 2) AS nearest_plant_distance_miles
FROM dc LEFT JOIN ranked r ON r.rid = dc.rid AND r.rn = 1
