SELECT ts_ns, id, severity_text, severity_number, body, resource FROM logs
WHERE severity_number >= 17 AND resource['service.name'] IN ('checkout', 'payment') AND contains(lower(body), 'timeout')
