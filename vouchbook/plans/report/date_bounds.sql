SELECT min(created) AS min_date, max(created) AS max_date,
    min(created)::DATE::TIMESTAMP AS start_date, max(created)::DATE::TIMESTAMP AS end_date,
    count(*) FILTER (created > (SELECT max(created)::DATE FROM sheet)) AS n_after_end
FROM sheet
