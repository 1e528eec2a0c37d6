"""DataFrame operators: cleaning, encoding, profiling, aggregation, warehouse, network and models."""
