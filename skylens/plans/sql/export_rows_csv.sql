SELECT ts_ns::VARCHAR AS ts_ns, id, resource['service.name'] AS service, severity_text, body FROM logs WHERE severity_number >= 17
