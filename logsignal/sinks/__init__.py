"""Table writers: typed outputs, legacy string tables and appended metrics."""
