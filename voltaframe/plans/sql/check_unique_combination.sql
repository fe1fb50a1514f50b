-- Plant, month, source and mover combinations reported more than once.
SELECT plant_id_eia, report_date, energy_source_code, prime_mover_code, count(*) AS n_records
FROM generation_fuel GROUP BY ALL HAVING count(*) > 1
