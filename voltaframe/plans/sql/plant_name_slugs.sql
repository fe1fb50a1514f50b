-- Identifier-safe slug of each plant name.
SELECT plant_id_eia,
       CASE WHEN regexp_matches(s, '^[0-9]') THEN '_' || s ELSE s END AS slug
FROM (SELECT plant_id_eia,
             regexp_replace(regexp_replace(lower(plant_name_eia), '[ -]+', '_', 'g'),
                            '[^a-z0-9_]', '', 'g') AS s
      FROM plants)
