-- Distinct short names (up to three key words) of the focus zone's 2025 list.
SELECT DISTINCT array_to_string(list_filter(string_split_regex(trim(unit_name), '\s+'),
           lambda t: length(t) >= 3 AND NOT regexp_matches(t, '[0-9]')
                AND t NOT IN ('NUCLEAR', 'SOLAR', 'COAL'))[1:3], ' ') AS plant_name
FROM resource_units WHERE file_year = 2025 AND zone_name = 'COMED' AND unit_name IS NOT NULL
