-- Plant street addresses that are empty once spaces are trimmed.
SELECT plant_id_eia, street_address FROM plants WHERE trim(street_address) = ''
