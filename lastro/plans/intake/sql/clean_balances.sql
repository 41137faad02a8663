SELECT * EXCLUDE (modificado_em, name_date), name_date AS data_saldo FROM {{typed_saldo}}
