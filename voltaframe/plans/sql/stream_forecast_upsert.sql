-- After the whole stream, the forecast table equals the batch landing.
SELECT * FROM {{ingest_load_forecasts}}
