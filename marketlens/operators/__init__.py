"""DataFrame-to-DataFrame transformations, parameterized by lengths and thresholds."""
