-- Weekly Sunday runs (2020-10-04 to 2022-09-25) with no stored row.
SELECT d.snapshot_date
FROM (SELECT unnest(generate_series(DATE '2020-10-04', DATE '2022-09-25', INTERVAL 7 DAY))::DATE AS snapshot_date) d
WHERE d.snapshot_date NOT IN (SELECT DISTINCT snapshot_date FROM gmv_purchase_snapshot)
ORDER BY d.snapshot_date
