-- uses: sales_customer_spend, sales_top_products, sales_city_month, sales_inactive_customers, sales_city_ranking
SELECT 'sales_customer_spend' AS report, count(*) AS row_count,
       coalesce(sum(num_compras), 0)::BIGINT AS sales_counted
FROM sales_customer_spend
UNION ALL
SELECT 'sales_top_products', count(*), coalesce(sum(num_transacciones), 0)::BIGINT
FROM sales_top_products
UNION ALL
SELECT 'sales_city_month', count(*), coalesce(sum(transacciones), 0)::BIGINT FROM sales_city_month
UNION ALL
SELECT 'sales_inactive_customers', count(*), 0 FROM sales_inactive_customers
UNION ALL
SELECT 'sales_city_ranking', count(*), coalesce(sum(total_compras), 0)::BIGINT
FROM sales_city_ranking
