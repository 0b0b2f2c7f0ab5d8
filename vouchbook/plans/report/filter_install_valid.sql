SELECT * FROM admitted WHERE instal_valid = 'si'
