SELECT count(*) AS n_rows, count(created) AS n_dated,
    count(*) FILTER (created_malformed OR installed_malformed) AS n_malformed,
    n_dated > 0 AND n_malformed = 0 AS is_valid
FROM sheet
