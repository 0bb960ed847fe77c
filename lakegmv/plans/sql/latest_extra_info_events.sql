-- Newest valid extra-info event per purchase_id, whole row.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY transaction_datetime DESC, purchase_partition DESC NULLS LAST, subsidiary DESC NULLS LAST,
             transaction_date DESC NULLS LAST) AS rn
  FROM purchase_extra_info
  WHERE purchase_id IS NOT NULL)
WHERE rn = 1
