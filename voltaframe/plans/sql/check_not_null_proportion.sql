-- States whose share of plants with a latitude is outside [0.95, 1].
SELECT state, count(latitude) / count(*) AS not_null_proportion FROM plants GROUP BY state
HAVING count(latitude) / count(*) < 0.95 OR count(latitude) / count(*) > 1
