"""DataFrame -> DataFrame building blocks: profiling, cleaning, features, splits, metrics, models."""
