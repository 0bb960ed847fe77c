-- Field changes between consecutive stored states of a purchase.
WITH runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY purchase_id, snapshot_date
      ORDER BY order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
               purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM gmv_purchase_snapshot)
  WHERE rn = 1),
paired AS (
  SELECT *,
    lag(snapshot_date) OVER w AS previous_snapshot_date,
    lag(order_date) OVER w AS p_order_date, lag(release_date) OVER w AS p_release_date,
    lag(purchase_status) OVER w AS p_purchase_status, lag(purchase_value) OVER w AS p_purchase_value,
    lag(subsidiary) OVER w AS p_subsidiary
  FROM runs WINDOW w AS (PARTITION BY purchase_id ORDER BY snapshot_date)),
diffs AS (
  SELECT purchase_id, snapshot_date, previous_snapshot_date,
    list_filter([
      CASE WHEN order_date IS DISTINCT FROM p_order_date THEN 'order_date' END,
      CASE WHEN release_date IS DISTINCT FROM p_release_date THEN 'release_date' END,
      CASE WHEN purchase_status IS DISTINCT FROM p_purchase_status THEN 'purchase_status' END,
      CASE WHEN purchase_value IS DISTINCT FROM p_purchase_value THEN 'purchase_value' END,
      CASE WHEN subsidiary IS DISTINCT FROM p_subsidiary THEN 'subsidiary' END], lambda x: x IS NOT NULL) AS changed,
    p_purchase_value AS old_purchase_value, purchase_value AS new_purchase_value
  FROM paired WHERE previous_snapshot_date IS NOT NULL)
SELECT * FROM diffs WHERE len(changed) > 0
