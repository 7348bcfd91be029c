"""DataFrame transformations, independent of storage paths. Missing values in daily tables must be null, not NaN."""
