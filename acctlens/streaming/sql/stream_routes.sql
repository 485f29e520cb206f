-- When the stream has ended, it has stored what screening in one batch gives.
FROM (${route_transactions})
