"""General-purpose DataFrame operators that handle data skew from high-volume accounts."""
