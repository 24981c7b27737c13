SELECT * FROM updated_log
