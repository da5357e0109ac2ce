SELECT source, seq, field, as_integer AS value
FROM {{shared/raw_values}}
WHERE (source = 'raw_apps' AND field IN ('ratings', 'installs'))
   OR (source = 'raw_reviews' AND field IN ('score', 'thumbsUpCount'))
