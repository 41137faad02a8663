SELECT * EXCLUDE (chart) FROM {{chart_segments}} WHERE chart = 'custody'
