"""DataFrame-to-DataFrame operators: cleaning, joins, aggregations and data checks."""
