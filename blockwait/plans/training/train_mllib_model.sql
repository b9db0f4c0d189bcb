-- Uses: train_wait_model
SELECT * FROM train_wait_model
