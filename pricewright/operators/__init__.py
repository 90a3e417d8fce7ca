"""DataFrame operators: cleaning, profiling, grouping, encoding, splits and blending."""
