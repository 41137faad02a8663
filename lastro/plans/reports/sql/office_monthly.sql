SELECT * EXCLUDE (whole_office, codigo_assessor) FROM {{monthly_measures}} WHERE whole_office
