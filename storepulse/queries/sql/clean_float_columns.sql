SELECT seq, field, as_double AS value
FROM {{shared/raw_values}} WHERE source = 'raw_apps' AND field IN ('score', 'price')
