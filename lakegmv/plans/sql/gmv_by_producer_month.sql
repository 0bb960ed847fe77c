-- GMV per producer and order month, now and from the rows stored by the month's last day.
WITH producers AS (
  SELECT purchase_id, producer_id FROM purchase
  WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY purchase_id
                             ORDER BY transaction_datetime DESC NULLS LAST, buyer_id DESC NULLS LAST,
                                      prod_item_id DESC NULLS LAST, order_date DESC NULLS LAST,
                                      release_date DESC NULLS LAST, producer_id DESC NULLS LAST) = 1),
current_rows AS (
  SELECT purchase_id, date_trunc('month', order_date)::DATE AS order_month, purchase_value FROM gmv_purchase_snapshot
  QUALIFY row_number() OVER (PARTITION BY purchase_id
                             ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
                                    purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1),
close_rows AS (
  SELECT purchase_id, date_trunc('month', order_date)::DATE AS order_month, purchase_value FROM gmv_purchase_snapshot
  WHERE snapshot_date <= last_day(order_date)
  QUALIFY row_number() OVER (PARTITION BY purchase_id, date_trunc('month', order_date)
                             ORDER BY snapshot_date DESC, order_date DESC NULLS LAST, release_date DESC NULLS LAST, purchase_status DESC NULLS LAST,
                                    purchase_value DESC NULLS LAST, subsidiary DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1),
counted AS (
  SELECT *, true AS is_now FROM current_rows UNION ALL SELECT *, false FROM close_rows),
totals AS (
  SELECT producer_id, order_month,
         round(sum(purchase_value::VARCHAR::DECIMAL(38,10)) FILTER (is_now), 2)::DOUBLE AS gmv,
         round(sum(purchase_value::VARCHAR::DECIMAL(38,10)) FILTER (NOT is_now), 2)::DOUBLE AS gmv_at_close,
         count(purchase_id) FILTER (is_now) AS purchase_count, count(purchase_id) FILTER (NOT is_now) AS count_at_close
  FROM counted LEFT JOIN producers USING (purchase_id) GROUP BY producer_id, order_month)
SELECT *, round(coalesce(gmv, 0) - coalesce(gmv_at_close, 0), 2) AS gmv_change FROM totals
