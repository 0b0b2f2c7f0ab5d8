SELECT nombre_del_cliente_referidor FROM in_default_range
