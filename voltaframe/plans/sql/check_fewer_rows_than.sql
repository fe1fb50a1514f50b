-- Dates on both sides where the nuclear feed does not have fewer rows than the regular one.
WITH a AS (SELECT report_date, count(*) AS model_rows FROM generation_fuel_nuclear GROUP BY 1),
     b AS (SELECT report_date, count(*) AS compare_rows FROM generation_fuel GROUP BY 1)
SELECT a.report_date, model_rows, compare_rows FROM a JOIN b USING (report_date)
WHERE model_rows >= compare_rows
