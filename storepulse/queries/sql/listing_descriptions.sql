SELECT app_id, {{shared/text_of_markup}} AS description,
       len(regexp_extract_all(lower(description), '\p{L}+'))::INT AS words,
       (SELECT count(*) FROM {{shared/bullets}} AS b WHERE b.app_id = d.app_id)::INT AS bullets
FROM (SELECT app_id, regexp_replace(html, '<[/!]?[A-Za-z][^<>]*>', ' ', 'g') AS markup
      FROM {{shared/unstyled_descriptions}}) AS d
