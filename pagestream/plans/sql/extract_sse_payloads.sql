-- extract_sse_payloads
SELECT capture_id, line_no, payload FROM capture_payloads
