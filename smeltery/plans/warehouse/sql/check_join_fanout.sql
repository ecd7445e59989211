SELECT *, greatest(demographic_matches, 1) * greatest(location_matches, 1) AS row_count
FROM (
    SELECT cst_id,
           (SELECT count(*) FROM {{silver_demographics}}
            WHERE upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))) AS demographic_matches,
           (SELECT count(*) FROM {{silver_locations}}
            WHERE upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))) AS location_matches
    FROM {{silver_customers}}
)
WHERE row_count > 1
