"""DataFrame operators: preparation, encoding, sampling, training, metrics."""
