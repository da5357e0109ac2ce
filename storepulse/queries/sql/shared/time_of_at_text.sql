-- at_text as a time, if it is a real one in the standard form.
CASE WHEN regexp_full_match(at_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND at_text >= '0001'
     THEN try_cast(at_text AS TIMESTAMP) END
