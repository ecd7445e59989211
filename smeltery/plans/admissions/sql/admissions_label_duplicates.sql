-- Rows compare field by field with nulls last, and sno is the first field.
SELECT entry.*,
       if(row_number() OVER (PARTITION BY (mrd_no, doa, dod) ORDER BY entry) = 1, 'Unique', 'Duplicate')
           AS duplicate_status
FROM heart_data entry
