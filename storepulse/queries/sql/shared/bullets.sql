SELECT app_id, {{shared/text_of_markup}} AS bullet
FROM (SELECT app_id,
             item.regexp_replace('</?(li|ul|ol)[\s>].*', '', 'is').regexp_replace('<[/!]?[A-Za-z][^<>]*>', ' ', 'g')
                 AS markup
      FROM (SELECT app_id, unnest(regexp_split_to_array(html, '(?i)<li(?:\s[^<>]*)?>')[2:]) AS item
            FROM {{shared/unstyled_descriptions}}))
WHERE bullet <> ''
