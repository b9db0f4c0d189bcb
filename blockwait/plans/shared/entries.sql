-- Every element of a gas-price table that can be trained on.
-- Uses: gas_table_entries
SELECT snapshot_id, fetched_at, gasprice AS x, expected_time AS y FROM gas_table_entries WHERE usable
