-- capture_to_topic
SELECT capture_id, line_no, txt AS value FROM capture_object WHERE is_object
