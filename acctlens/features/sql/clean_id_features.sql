WITH verbatim AS (${batch_legs}), spellings AS (SELECT acct AS raw FROM verbatim),
cleaned AS (FROM (${cleaned_spellings}) WHERE clean != ''), legs AS (
    SELECT verbatim.* REPLACE (own.clean AS acct, other.clean AS partner), 0 AS part
    FROM verbatim
    JOIN cleaned own ON own.raw = acct
    LEFT JOIN cleaned other ON other.raw = partner
)
SELECT * EXCLUDE (part), (acct IN (SELECT acct FROM (${cleaned_alerts})))::INT AS label
FROM (${leg_features})
