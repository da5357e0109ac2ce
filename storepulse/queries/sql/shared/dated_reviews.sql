SELECT * FROM {{shared/timed_reviews}} WHERE ts IS NOT NULL
