-- The legs as the batch profile counts them.
SELECT * REPLACE (coalesce(channel_type, 'nan') AS channel_type) FROM (${all_legs})
