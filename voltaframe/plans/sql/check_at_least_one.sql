-- Plants whose generation rows never report fuel units.
SELECT plant_id_eia, count(fuel_consumed_units) AS non_null_count FROM generation_fuel
GROUP BY plant_id_eia HAVING count(fuel_consumed_units) = 0
