-- Data-center and plant pairs within 25 great-circle miles (brute force over all pairs).
WITH dc AS (
    SELECT name, address, latitude, longitude FROM {{restore_data_centers}}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pl AS (
    SELECT plant_id_eia, latitude, longitude FROM plants
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT dc.name AS data_center_name, dc.address, dc.latitude AS dc_latitude,
           dc.longitude AS dc_longitude, pl.plant_id_eia,
           2 * 3961 * asin(least(1.0, sqrt(
               pow(sin(radians(pl.latitude - dc.latitude) / 2), 2)
               + cos(radians(dc.latitude)) * cos(radians(pl.latitude))
                 * pow(sin(radians(pl.longitude - dc.longitude) / 2), 2)))) AS distance_miles
    FROM dc, pl
)
SELECT * FROM pairs WHERE distance_miles <= 25
