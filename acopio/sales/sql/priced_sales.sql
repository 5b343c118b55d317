-- The sales of known products, with their exact amount.
SELECT ventas.*, nombre_producto,
       cantidad * CASE WHEN isfinite(precio) THEN precio::VARCHAR::DECIMAL(38, 2) END AS amount
FROM ventas JOIN productos USING (id_producto)
