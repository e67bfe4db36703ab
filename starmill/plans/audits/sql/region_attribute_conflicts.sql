SELECT region_code, attribute, kept_value, discarded_value, count(*) AS row_count
FROM (
    SELECT r.region_code, unnest(['region_name', 'division', 'households']) AS attribute,
           unnest([strip_accents(upper(r.region_name)), strip_accents(upper(r.division)), r.households::VARCHAR])
               AS kept_value,
           unnest([strip_accents(upper(trim(s.region_name, ' '))), strip_accents(upper(trim(s.division, ' '))),
                   CASE WHEN regexp_full_match(replace(trim(s.households, ' '), '.', ''), '[0-9]{1,9}')
                        THEN try_cast(replace(s.households, '.', '') AS INT)::VARCHAR END]) AS discarded_value
    FROM stg_store_region s JOIN service_region r ON r.region_code = strip_accents(upper(trim(s.region_code, ' ')))
    WHERE trim(s.region_code, ' ') <> ''
)
WHERE discarded_value NOT IN ('', kept_value)
GROUP BY ALL
