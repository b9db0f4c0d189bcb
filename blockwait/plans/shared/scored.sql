-- Every valid message with its prediction.
-- Uses: valid, model
SELECT *, (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time FROM valid
