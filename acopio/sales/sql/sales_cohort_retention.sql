WITH aged AS (
    SELECT id_cliente, fecha, min(fecha) OVER (PARTITION BY id_cliente) AS first_purchase
    FROM ventas JOIN clientes USING (id_cliente)
    WHERE fecha IS NOT NULL
), cells AS (
    SELECT strftime(first_purchase, '%Y-%m') AS cohort,
           date_diff('month', first_purchase, fecha)::INTEGER AS months_after,
           count(DISTINCT id_cliente) AS buyers
    FROM aged
    GROUP BY ALL
)
SELECT cells.*, opening.buyers AS cohort_size, cells.buyers / opening.buyers AS retention
FROM cells JOIN cells opening ON opening.cohort = cells.cohort AND opening.months_after = 0
