-- Keys of the de-duplicated generation reports with the preferred maturity and generation.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY plant_id_eia, report_date, energy_source_code, prime_mover_code
        ORDER BY (data_maturity = 'final') IS TRUE DESC, net_generation_mwh DESC NULLS LAST,
                 fuel_type_code_pudl DESC NULLS LAST, fuel_type_code_agg DESC NULLS LAST,
                 data_maturity DESC NULLS LAST, fuel_consumed_mmbtu DESC NULLS LAST,
                 fuel_consumed_for_electricity_mmbtu DESC NULLS LAST,
                 fuel_consumed_units DESC NULLS LAST,
                 fuel_consumed_for_electricity_units DESC NULLS LAST,
                 fuel_mmbtu_per_unit DESC NULLS LAST) AS rn
    FROM generation_fuel)
WHERE rn = 1
