-- Forbidden maturity values present in the generation source.
SELECT DISTINCT data_maturity FROM generation_fuel WHERE data_maturity IN ('incremental_ytd')
