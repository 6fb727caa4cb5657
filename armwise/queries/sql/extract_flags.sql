-- uses: snapshot_objects
SELECT file_name, line_no, trim(member.key, '$') AS flag_name, user_id,
    CASE
        WHEN member.type = 'BOOLEAN' THEN member.value::VARCHAR = 'true'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN abs(try_cast(member.value::VARCHAR AS DOUBLE)) >= 1
        WHEN regexp_full_match(member.value ->> '$', '[\s\v]*[+-]?[0-9]+[\s\v]*')
            THEN regexp_matches(member.value ->> '$', '[1-9]')
    END AS flag_value
FROM snapshot_objects, json_each(object) AS member
QUALIFY row_number() OVER (PARTITION BY file_name, line_no, flag_name ORDER BY member.id DESC) = 1
