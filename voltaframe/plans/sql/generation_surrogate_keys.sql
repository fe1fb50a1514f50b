-- MD5 key of plant, month, energy source and prime mover per generation row.
SELECT plant_id_eia, report_date, energy_source_code, prime_mover_code,
       md5(coalesce(CAST(plant_id_eia AS VARCHAR), '') || '-' ||
           coalesce(strftime(report_date, '%Y-%m-%d'), '') || '-' ||
           coalesce(energy_source_code, '') || '-' || coalesce(prime_mover_code, ''))
           AS generation_key
FROM generation_fuel
