-- Per located data center: plants within 25 miles and their generation since 2024-07-01.
WITH dc AS (
    SELECT row_number() OVER () AS rid, name, address, latitude, longitude
    FROM {{restore_data_centers}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pl AS (
    SELECT plant_id_eia, latitude, longitude FROM plants
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), gen AS (
    SELECT plant_id_eia, sum(net_generation_mwh) AS g FROM {{generation_fact}}
    WHERE report_date >= DATE '2024-07-01' GROUP BY plant_id_eia
), pairs AS (
    SELECT dc.rid, pl.plant_id_eia FROM dc, pl
    WHERE 2 * 3961 * asin(least(1.0, sqrt(
               pow(sin(radians(pl.latitude - dc.latitude) / 2), 2)
               + cos(radians(dc.latitude)) * cos(radians(pl.latitude))
                 * pow(sin(radians(pl.longitude - dc.longitude) / 2), 2)))) <= 25
)
SELECT dc.name AS data_center_name, dc.address, dc.latitude AS dc_latitude,
       dc.longitude AS dc_longitude, count(p.plant_id_eia) AS plants_within,
       sum(gen.g) AS nearby_generation_mwh
FROM dc LEFT JOIN pairs p ON p.rid = dc.rid LEFT JOIN gen ON gen.plant_id_eia = p.plant_id_eia
GROUP BY dc.rid, dc.name, dc.address, dc.latitude, dc.longitude
