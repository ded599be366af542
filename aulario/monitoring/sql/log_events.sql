-- The log lines that are JSON objects.
SELECT *, if(json_valid(linea), linea, NULL)::JSON AS body
FROM etl_log
WHERE json_type(body) = 'OBJECT'
