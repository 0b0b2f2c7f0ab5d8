SELECT * FROM admitted WHERE created_referido BETWEEN '2023-01-01' AND '2023-06-30'
