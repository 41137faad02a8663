SELECT * EXCLUDE (modificado_em, name_date) FROM {{typed_positivador}}
