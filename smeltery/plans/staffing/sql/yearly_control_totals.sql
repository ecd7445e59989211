SELECT year, sum(total_rows)::BIGINT AS total_rows, sum(stated_hours)::BIGINT AS stated,
       sum(detail_hours)::BIGINT AS detail, sum(unassigned_hours)::BIGINT AS unassigned,
       stated - detail AS difference,
       CASE WHEN stated = detail THEN 'match'
            WHEN stated <> detail THEN 'mismatch' ELSE 'incomplete' END AS status
FROM {{staffing_reconcile_totals}}
GROUP BY year
