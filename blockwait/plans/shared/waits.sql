-- The outcomes with a known block.
-- Uses: outcomes
SELECT * FROM outcomes WHERE mined_at IS NOT NULL
