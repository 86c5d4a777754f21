-- needs: change_messages
SELECT DISTINCT table_name, row_id, product_id, log_file, log_pos, log_row, op FROM change_messages
