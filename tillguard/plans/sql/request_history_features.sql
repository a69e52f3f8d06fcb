SELECT * EXCLUDE (customer_has_history, terminal_has_history) FROM $point_in_time_features
