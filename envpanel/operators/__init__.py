"""DataFrame-to-DataFrame operators: joins, resampling, statistics, models."""
