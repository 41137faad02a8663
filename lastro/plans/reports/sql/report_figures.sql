-- The advisor report and the office report, one row per figure.
UNPIVOT (
    SELECT report, data_referencia, codigo_assessor,
           COLUMNS(* EXCLUDE (report, data_referencia, codigo_assessor))::DOUBLE
    FROM (
        SELECT 'vw_aai' AS report, * FROM {{advisor_monthly}}
        UNION ALL BY NAME
        SELECT 'vw_escritorio' AS report, * FROM {{office_monthly}}
    )
)
ON COLUMNS(* EXCLUDE (report, data_referencia, codigo_assessor))
INTO NAME measure VALUE figure
