SELECT * EXCLUDE (deviation_flag) FROM batches
