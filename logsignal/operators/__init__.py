"""DataFrame-to-DataFrame operators: rollups, profiling, features and models."""
