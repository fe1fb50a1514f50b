-- Report dates whose row counts differ between the source and the staged rows.
WITH a AS (SELECT report_date, count(*) AS n FROM generation_fuel GROUP BY 1),
     b AS (SELECT report_date, count(*) AS n FROM {{stage_generation}} GROUP BY 1)
SELECT coalesce(a.report_date, b.report_date) AS report_date,
       coalesce(a.n, 0) AS model_rows, coalesce(b.n, 0) AS compare_rows,
       abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS difference
FROM a FULL OUTER JOIN b ON a.report_date IS NOT DISTINCT FROM b.report_date
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
