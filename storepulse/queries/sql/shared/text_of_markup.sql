-- markup with its white space collapsed and its entities decoded. Only the six most common ones are known here.
trim(regexp_replace(
    markup.replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
          .replace('&#39;', '''').replace('&amp;', '&'),
    '[\t\n\f\r\p{Z}]+', ' ', 'g'), ' ')
