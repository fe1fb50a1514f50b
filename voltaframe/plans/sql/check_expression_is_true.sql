-- Generation rows burning more fuel for electricity than in total.
SELECT * FROM generation_fuel
WHERE NOT coalesce(fuel_consumed_for_electricity_mmbtu <= fuel_consumed_mmbtu, true)
