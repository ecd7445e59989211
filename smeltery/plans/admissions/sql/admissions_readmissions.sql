WITH stays AS (
    SELECT DISTINCT mrd_no, admitted, discharged
    FROM {{dated_admissions}} WHERE admitted <= discharged AND mrd_no <> '0'
)
SELECT s.*, min(later.admitted) AS next_admitted, (next_admitted - s.discharged)::INT AS gap_days,
       coalesce(gap_days <= 30, false) AS readmitted_30d
FROM stays s LEFT JOIN stays later ON later.mrd_no = s.mrd_no AND later.admitted > s.discharged
GROUP BY s.mrd_no, s.admitted, s.discharged
