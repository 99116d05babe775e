SELECT class_id, json_extract_string(decode(content), '$."' || class_id || '"') AS class_name
FROM sign_files, range(43) AS classes(class_id)
WHERE path = 'class_names.json'
