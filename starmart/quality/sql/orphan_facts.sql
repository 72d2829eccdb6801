SELECT * FROM (${fact_keys}) WHERE broken_keys <> ''
