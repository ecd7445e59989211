WITH pairs AS (
    SELECT cst_gender, if(min(gen) = max(gen), min(gen), 'Female or Male')
    FROM {{silver_customers}} JOIN {{silver_demographics}} ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_gender = 'n/a' AND gen <> 'n/a'
    GROUP BY cst_id, cst_gender
)
FROM {{changed_pairs}}
