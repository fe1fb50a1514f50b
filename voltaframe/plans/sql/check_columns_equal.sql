-- Fact rows whose total record count is not final plus provisional.
SELECT plant_id_eia, report_date, fuel_dim_key, total_records AS actual,
       final_records + provisional_records AS expected
FROM {{generation_fact}} WHERE total_records <> final_records + provisional_records
