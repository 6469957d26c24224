-- The complete rows of the collector's first delivery.
SELECT * FROM (@all_hits) WHERE NOT is_new
