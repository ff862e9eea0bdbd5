"""DataFrame-to-DataFrame operators: profiling, sampling, features, trees, joins, upserts."""
