-- buffer_rejects
SELECT "time", domain, page_title, user_name, user_id, is_bot, "interval" FROM buffer_checked WHERE NOT valid
