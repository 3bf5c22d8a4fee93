SELECT id, ts_ns, attrs_string, attrs_number,
       attrs_string['http.method'] AS attribute_string_http_method,
       map_contains(attrs_string, 'http.method') AS attribute_string_http_method_exists,
       attrs_number['http.status_code'] AS attribute_number_http_status_code,
       map_contains(attrs_number, 'http.status_code') AS attribute_number_http_status_code_exists
FROM logs
