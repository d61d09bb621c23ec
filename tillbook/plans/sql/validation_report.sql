SELECT * FROM {{broken_rules}}
