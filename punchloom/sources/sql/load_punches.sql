SELECT employee_id, punched_at, terminal_id, received_at FROM punches
