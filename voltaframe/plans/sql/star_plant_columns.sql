-- Plant register columns except the coordinates, prefixed.
SELECT plant_id_eia AS plant_plant_id_eia, plant_name_eia AS plant_plant_name_eia,
       city AS plant_city, county AS plant_county, state AS plant_state,
       street_address AS plant_street_address, zip_code AS plant_zip_code,
       timezone AS plant_timezone
FROM plants
