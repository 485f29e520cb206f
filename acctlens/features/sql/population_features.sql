-- The features to learn from (part 'base') and those to score (part 'cohort').
WITH every_leg AS (${batch_legs}), legs AS (
    SELECT *, 'base' AS part FROM every_leg
    WHERE (acct IN (${cohort}) OR partner IN (${cohort})) IS NOT TRUE
    UNION ALL
    SELECT *, 'cohort' FROM every_leg WHERE acct IN (${cohort})
)
FROM (${leg_features})
