SELECT * EXCLUDE (split_name) FROM scaled_cycles WHERE split_name = 'test'
