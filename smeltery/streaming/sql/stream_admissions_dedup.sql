SELECT mrd_no, doa, dod, min(sno) AS kept_sno, count(*) - 1 AS duplicate_count
FROM heart_data
GROUP BY ALL
