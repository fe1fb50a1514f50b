-- Newest-snapshot data centers that have both coordinates.
SELECT name AS data_center_name, latitude AS dc_latitude, longitude AS dc_longitude
FROM {{restore_data_centers}}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
