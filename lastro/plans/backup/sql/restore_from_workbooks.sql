SELECT *, if(data_saldo IS NULL, 'full', 'daily') AS restored_from FROM tb_saldo
