-- The features of every account in the batch profile.
WITH legs AS (SELECT *, 0 AS part FROM (${batch_legs}))
SELECT * EXCLUDE (part) FROM (${leg_features})
