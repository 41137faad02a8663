SELECT chart, codigo_assessor, sum(valor_log) AS total_log,
       (row_number() OVER (
           PARTITION BY chart ORDER BY round(sum(valor_log), 6), codigo_assessor::BIGINT
       ))::INTEGER AS bar_rank
FROM {{chart_segments}}
GROUP BY chart, codigo_assessor
