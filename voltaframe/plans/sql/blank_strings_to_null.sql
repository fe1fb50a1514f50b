-- Empty strings as NULL in every text column of the plant register.
SELECT plant_id_eia, nullif(plant_name_eia, '') AS plant_name_eia, nullif(city, '') AS city,
       nullif(county, '') AS county, nullif(state, '') AS state,
       nullif(street_address, '') AS street_address, nullif(zip_code, '') AS zip_code,
       nullif(timezone, '') AS timezone, latitude, longitude
FROM plants
