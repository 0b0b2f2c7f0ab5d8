SELECT replace(lower(upper(name_key)), 'ß', 'ss') AS name_key,
    first(spelling ORDER BY n DESC, spelling) AS display_name, count(*) AS n_spellings, sum(n)::BIGINT AS cuenta
FROM folded_names GROUP BY 1
