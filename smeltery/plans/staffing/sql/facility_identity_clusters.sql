WITH RECURSIVE uses AS (
    SELECT DISTINCT facility_number AS number, normal_form
    FROM {{facility_name_uses}} WHERE facility_number IS NOT NULL
), reach(facility_number, other) AS (
    SELECT facility_number, facility_number FROM hospital_staffing WHERE facility_number IS NOT NULL
    UNION
    SELECT facility_number, b.number
    FROM reach JOIN uses a ON a.number = other JOIN uses b ON b.normal_form = a.normal_form
)
SELECT facility_number, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
