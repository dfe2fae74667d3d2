"""DataFrame -> DataFrame operators: crawl walks, cleaning, sampling,
profiling, features, models, evaluation and run-log analytics."""
