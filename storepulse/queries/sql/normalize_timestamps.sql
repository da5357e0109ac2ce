SELECT seq, as_time AS "at" FROM {{shared/raw_values}} WHERE source = 'raw_reviews' AND field = 'at'
