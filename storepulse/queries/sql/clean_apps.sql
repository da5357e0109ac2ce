SELECT seq,
       nullif(max(txt) FILTER (field = 'appId'), '') AS appId,
       nullif(max(txt) FILTER (field = 'title'), '') AS title,
       nullif(max(txt) FILTER (field = 'developer'), '') AS developer,
       max(as_double) FILTER (field = 'score') AS score,
       max(as_integer) FILTER (field = 'ratings') AS ratings,
       max(as_integer) FILTER (field = 'installs') AS installs,
       nullif(max(txt) FILTER (field = 'genre'), '') AS genre,
       max(as_double) FILTER (field = 'price') AS price
FROM {{shared/raw_values}} WHERE source = 'raw_apps' GROUP BY seq
