"""Jobs that persist their results: training, backfills, merges and the end-to-end pipeline."""
