-- uses: snapshot_objects
SELECT file_name, line_no, user_id, ampl_user_data FROM snapshot_objects WHERE object IS NULL
