-- Final latest report date per plant state after the whole generation stream has been read.
SELECT p.state, max(g.report_date) AS latest_report_date
FROM generation_fuel g LEFT JOIN plants p ON g.plant_id_eia = p.plant_id_eia
GROUP BY p.state
