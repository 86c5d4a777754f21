-- needs: bound_fields
SELECT file_name, line_no, column_name, target_table, problem, field_text FROM bound_fields WHERE problem IS NOT NULL
