-- (plant id, row count) pairs present on one side only.
WITH a AS (SELECT plant_id_eia, count(*) AS num_rows FROM generation_fuel GROUP BY 1),
     b AS (SELECT plant_id_eia, count(*) AS num_rows FROM plants GROUP BY 1)
SELECT 'model_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'to_only' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
