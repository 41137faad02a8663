-- The mask of the column amount.
CASE WHEN amount = 0 THEN '0' ELSE
    if(amount < 0, '-', '')
    || rpad(
        left(split_part(round(abs(amount), 2)::VARCHAR, '.', 1), 2),
        strpos(round(abs(amount), 2)::VARCHAR, '.')::INTEGER - 1,
        '*')
    || '.**'
END
