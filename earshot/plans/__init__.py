"""Query plan building blocks that handle data skew."""
