"""DataFrame utilities that produce exact results and preserve parallelism under data skew."""
