-- Distinct fuel categories by row count descending, ties by value.
SELECT fuel_category,
       CAST(row_number() OVER (ORDER BY count(*) DESC, fuel_category) AS INTEGER) AS position,
       count(*) AS n_records
FROM {{combine_generation}}
WHERE fuel_category IS NOT NULL
GROUP BY fuel_category
