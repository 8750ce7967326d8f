"""DataFrame operators: ordered numbering, deduplication, statistics, distributions, ranking."""
