WITH levels AS (
    SELECT acct, feature, CASE WHEN abs(value) < 1e-9 THEN 0 ELSE value END::FLOAT AS level
    FROM (${labelled_feature_values})
), ranks AS MATERIALIZED (
    SELECT acct, feature, CASE WHEN level IS NOT NULL THEN
        rank() OVER (PARTITION BY feature ORDER BY level)
        + (count(*) OVER (PARTITION BY feature, level) - 1) / 2 END AS rank
    FROM levels
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.rank + b.rank) AS accounts,
    CASE WHEN count(DISTINCT a.rank + 0 * b.rank) > 1 AND count(DISTINCT b.rank + 0 * a.rank) > 1
        THEN corr(a.rank, b.rank) END AS rank_correlation
FROM ranks a JOIN ranks b ON a.acct = b.acct AND a.feature < b.feature
GROUP BY ALL
