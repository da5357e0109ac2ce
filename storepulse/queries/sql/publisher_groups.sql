WITH RECURSIVE contacts AS (
    SELECT DISTINCT app_id, kind, nullif(lower(trim(contact, ' ')), '') AS contact
    FROM (SELECT app_id, unnest([1, 2, 3]) AS kind, unnest([developer, developer_email, developer_address]) AS contact
          FROM app_listings WHERE app_id <> '')
), links AS (
    SELECT DISTINCT a.app_id AS near, b.app_id AS far FROM contacts AS a JOIN contacts AS b USING (kind, contact)
), reach AS (
    SELECT app_id, app_id AS other FROM contacts
    UNION
    SELECT app_id, far FROM reach JOIN links ON near = other
)
SELECT app_id, min(other) AS group_id, count(*) AS group_apps FROM reach GROUP BY app_id
