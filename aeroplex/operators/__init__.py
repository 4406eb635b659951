"""Graph operators: construction, degrees, filters, algorithms, sketches."""
