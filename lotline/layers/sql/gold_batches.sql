SELECT * FROM batches
