-- Distinct simplified names of the focus zone per year, by first appearance.
SELECT file_year,
       CAST(row_number() OVER (PARTITION BY file_year ORDER BY first_row, simplified_name)
            AS INTEGER) AS position,
       simplified_name
FROM (SELECT file_year, simplified_name, min(row_number) AS first_row
      FROM {{simplify_resource_names}}
      WHERE zone_name = 'COMED' AND simplified_name IS NOT NULL GROUP BY 1, 2)
