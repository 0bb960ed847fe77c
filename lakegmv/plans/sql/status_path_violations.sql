-- Steps from one status to another that a purchase mustn't take.
WITH e AS (
  SELECT DISTINCT * FROM purchase
  WHERE purchase_id IS NOT NULL AND order_date IS NOT NULL AND purchase_status IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY transaction_datetime, buyer_id NULLS FIRST, prod_item_id NULLS FIRST, order_date NULLS FIRST, release_date NULLS FIRST,
             producer_id NULLS FIRST, purchase_partition NULLS FIRST, prod_item_partition NULLS FIRST,
             purchase_total_value NULLS FIRST, purchase_status NULLS FIRST, transaction_date NULLS FIRST) AS n
  FROM e),
steps AS (
  SELECT b.purchase_id, row_number() OVER (PARTITION BY b.purchase_id ORDER BY b.n)::INT AS step,
         a.purchase_status AS from_status, b.purchase_status AS to_status, b.transaction_datetime AS changed_at
  FROM numbered a JOIN numbered b ON a.purchase_id = b.purchase_id AND b.n = a.n + 1
  WHERE a.purchase_status <> b.purchase_status)
SELECT * FROM steps
WHERE (from_status, to_status) NOT IN (('INICIADA', 'APROVADA'), ('INICIADA', 'CANCELADA'), ('APROVADA', 'CANCELADA'), ('APROVADA', 'REEMBOLSADA'))
