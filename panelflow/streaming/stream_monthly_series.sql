-- The named and split series after all fetches have arrived.
-- uses: split_region
SELECT * FROM split_region
