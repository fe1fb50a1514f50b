-- First key word of each unit name, upper-cased.
SELECT file_year, zone_name, row_number,
       upper(list_filter(string_split_regex(trim(unit_name), '\s+'),
             lambda t: length(t) >= 3 AND NOT regexp_matches(t, '[0-9]')
                  AND t NOT IN ('NUCLEAR', 'SOLAR', 'COAL'))[1]) AS simplified_name
FROM resource_units
