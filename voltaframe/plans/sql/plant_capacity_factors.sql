-- Monthly generation of each plant as a share of what its capacity of that year could produce.
WITH plant_months AS (
    SELECT plant_id_eia, report_month_start, sum(net_generation_mwh) AS net_generation_mwh
    FROM {{combine_generation}} GROUP BY ALL
)
SELECT m.*, nameplate_capacity_mw, CASE WHEN nameplate_capacity_mw > 0 THEN
       net_generation_mwh / (nameplate_capacity_mw * 24 * day(last_day(report_month_start))) END AS capacity_factor
FROM plant_months m LEFT JOIN plant_capacity c ON c.plant_id_eia = m.plant_id_eia AND report_year = year(report_month_start)
