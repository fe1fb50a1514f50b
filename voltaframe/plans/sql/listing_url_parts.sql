-- Host, path and query parameter values of every listing page URL.
WITH u AS (
    SELECT page_id, url,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
           replace(replace(url, 'http://', ''), 'https://', '') AS p
    FROM listing_pages
)
SELECT page_id,
       split_part(split_part(h, '/', 1), '?', 1) AS url_host,
       CASE WHEN strpos(p, '/') > 0 THEN split_part(substr(p, strpos(p, '/') + 1), '?', 1)
            ELSE '' END AS url_path,
       nullif(split_part(split_part(url, 'page=', 2), '&', 1), '') AS page_param,
       nullif(split_part(split_part(url, 'source=', 2), '&', 1), '') AS source_param
FROM u
