SELECT * FROM {{changed_catalog}}
