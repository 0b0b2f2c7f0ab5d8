SELECT nombre_del_cliente_referidor, count(*) AS cuenta, max(created_referido) AS last_created
FROM admitted WHERE created_referido IS NOT NULL AND nombre_del_cliente_referidor IS NOT NULL GROUP BY ALL
