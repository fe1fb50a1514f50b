-- Monthly reporting ranges overlapping the next range of the same plant, source and mover.
WITH r AS (
    SELECT plant_id_eia, energy_source_code, prime_mover_code, report_date AS lower_bound,
           CAST(report_date + INTERVAL 1 MONTH AS DATE) AS upper_bound
    FROM generation_fuel
), n AS (
    SELECT *, lead(lower_bound) OVER (PARTITION BY plant_id_eia, energy_source_code,
               prime_mover_code ORDER BY lower_bound, upper_bound) AS next_lower_bound
    FROM r
)
SELECT * FROM n
WHERE lower_bound IS NULL OR upper_bound IS NULL OR lower_bound >= upper_bound
   OR (next_lower_bound IS NOT NULL AND upper_bound > next_lower_bound)
