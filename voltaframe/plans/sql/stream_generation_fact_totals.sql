-- Final per-plant monthly totals after the whole generation stream has been read.
SELECT plant_id_eia, report_date, sum(net_generation_mwh) AS net_generation_mwh,
       count(*) AS record_count
FROM generation_fuel
WHERE net_generation_mwh IS NOT NULL AND net_generation_mwh >= 0
GROUP BY plant_id_eia, report_date
