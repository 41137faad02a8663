SELECT *, if(data_ordem IS NULL, 'full', 'daily') AS restored_from FROM tb_ordens_rf
