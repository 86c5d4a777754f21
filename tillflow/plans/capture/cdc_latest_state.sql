-- needs: change_messages
SELECT number_id AS id, name, phone_number, epoch_ms(updated_ms) AS updated_at, op, log_file, log_pos, log_row,
    count(DISTINCT (log_file, log_pos, log_row, op)) OVER (PARTITION BY number_id) AS n_changes
FROM change_messages WHERE table_name = 'customers'
QUALIFY seq = max(seq) OVER (PARTITION BY number_id) AND op <> 'd'
