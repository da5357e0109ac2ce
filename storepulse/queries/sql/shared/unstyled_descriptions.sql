-- Each app's last description without its comments, scripts, style sheets and styling tags.
SELECT app_id,
       coalesce(description_html, '')
           .regexp_replace('<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'gis')
           .regexp_replace('</?(a|abbr|b|big|code|del|em|font|i|ins|mark|s|small|span|strike|strong|sub|sup|u|wbr)'
                           || '([\s/][^<>]*)?>', '', 'gi') AS html
FROM {{shared/last_listings}}
