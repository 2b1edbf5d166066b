"""DataFrame operators: page acceptance, flattening, dedup, reports, history and more."""
