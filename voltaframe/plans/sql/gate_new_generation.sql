-- Counts over the newest year of reports, with the status that each count gives.
WITH fresh AS (
    SELECT *, strftime(report_date, '%Y-%m') AS month FROM generation_fuel
    WHERE report_date > (SELECT max(report_date) - INTERVAL 12 MONTH FROM generation_fuel)
), counts AS (
    SELECT 'reports_present' AS check_name, count(*) AS counted FROM fresh
    UNION ALL SELECT 'months_present', count(DISTINCT month) FROM fresh
    UNION ALL SELECT 'final_without_generation', count(*) FROM fresh WHERE data_maturity = 'final' AND net_generation_mwh IS NULL
    UNION ALL SELECT 'unknown_plants', count(*) FROM fresh WHERE plant_id_eia NOT IN (SELECT plant_id_eia FROM plants)
    UNION ALL SELECT 'fuel_above_total', count(*) FROM fresh
              WHERE data_maturity = 'final' AND fuel_consumed_for_electricity_mmbtu > fuel_consumed_mmbtu
)
SELECT *, CASE WHEN check_name = 'reports_present' AND counted < 1 OR check_name = 'months_present' AND counted < 12
                    OR check_name IN ('final_without_generation', 'unknown_plants') AND counted > 0 THEN 'error'
               WHEN check_name = 'fuel_above_total' AND counted > 0 THEN 'warn' ELSE 'pass' END AS status
FROM counts
