-- uses: extract_flags
SELECT file_name, line_no, flag_name AS experiment, flag_value::INT AS arm
FROM extract_flags
WHERE starts_with(flag_name, 'exp') AND flag_value IS NOT NULL
