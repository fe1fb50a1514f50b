-- The latest report date of the generation source, 1900-01-01 when empty.
SELECT coalesce(max(report_date), DATE '1900-01-01') AS latest_report_date FROM generation_fuel
