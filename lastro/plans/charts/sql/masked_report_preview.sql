FROM {{masked_advisor_report}} ORDER BY data_referencia, codigo_assessor LIMIT 5
