-- Maturity values outside the accepted list, with counts.
SELECT data_maturity, count(*) AS n_records FROM generation_fuel
WHERE data_maturity IS NOT NULL AND data_maturity NOT IN ('final', 'provisional')
GROUP BY data_maturity
