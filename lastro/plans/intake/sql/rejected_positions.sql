SELECT r.*, CASE
    WHEN data_referencia IS NULL THEN 'no_name_date'
    WHEN row_month IS NULL THEN 'undated'
    ELSE 'other_month'
END AS reason
FROM raw_positivador r JOIN {{delivered_rows}} USING (linha)
WHERE kind = 'positivador' AND (row_month = data_referencia) IS NOT TRUE
