-- Data-center sites chained by steps of ten miles, and the capacity of plants within 25 miles of each chain.
WITH RECURSIVE center AS (
    SELECT DISTINCT name, address, latitude, longitude FROM data_center_snapshots
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM data_center_snapshots)
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), site AS (
    SELECT DISTINCT latitude, longitude FROM center
), step AS (
    SELECT a.latitude, a.longitude, b.latitude AS next_latitude, b.longitude AS next_longitude FROM site a, site b
    WHERE 2 * 3961 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 10
), reached AS (
    SELECT latitude, longitude, latitude AS anchor_latitude, longitude AS anchor_longitude FROM site
    UNION
    SELECT next_latitude, next_longitude, anchor_latitude, anchor_longitude FROM reached JOIN step USING (latitude, longitude)
), pocket AS (
    SELECT DISTINCT ON (latitude, longitude) * FROM reached
    ORDER BY latitude, longitude, anchor_latitude, anchor_longitude
), supplier AS (
    SELECT DISTINCT anchor_latitude, anchor_longitude, plant_id_eia FROM pocket a, plants b
    WHERE 2 * 3961 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 25
), supply AS (
    SELECT anchor_latitude, anchor_longitude, count(*) AS plant_count, sum(nameplate_capacity_mw) AS capacity_mw
    FROM supplier LEFT JOIN (SELECT DISTINCT * FROM plant_capacity
                             WHERE report_year = (SELECT max(report_year) FROM plant_capacity)) USING (plant_id_eia)
    GROUP BY ALL
)
SELECT anchor_latitude, anchor_longitude, count(DISTINCT (latitude, longitude)) AS site_count,
       count(DISTINCT (coalesce(name, chr(1)), coalesce(address, chr(1)))) AS data_center_count,
       coalesce(any_value(plant_count), 0) AS plant_count, coalesce(any_value(capacity_mw), 0) AS capacity_mw
FROM pocket JOIN center USING (latitude, longitude) LEFT JOIN supply USING (anchor_latitude, anchor_longitude)
GROUP BY anchor_latitude, anchor_longitude
