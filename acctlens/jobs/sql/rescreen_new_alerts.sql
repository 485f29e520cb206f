WITH earlier AS (
    SELECT acct FROM (${cleaned_alerts}) WHERE coalesce(alert_day, 0) <= 90
), routed AS (
    SELECT * EXCLUDE (route), CASE
        WHEN from_acct IN (FROM earlier) AND to_acct IN (FROM earlier) THEN 'both'
        WHEN from_acct IN (FROM earlier) THEN 'from_only'
        WHEN to_acct IN (FROM earlier) THEN 'to_only'
        ELSE 'neither' END AS old_route,
        route AS new_route
    FROM (${route_transactions})
)
FROM routed WHERE old_route != new_route
