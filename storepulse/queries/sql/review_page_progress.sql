SELECT app_id AS appId, page_no, page_id, status, page_size, running_total FROM {{shared/walked_pages}}
