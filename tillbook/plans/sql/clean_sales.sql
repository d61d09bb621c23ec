SELECT * FROM {{cleaned}}
