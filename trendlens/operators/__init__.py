"""DataFrame operators: windowed aggregation, ranking, de-duplication and sketches."""
