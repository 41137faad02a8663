SELECT * EXCLUDE (whole_office) FROM {{monthly_measures}} WHERE NOT whole_office
