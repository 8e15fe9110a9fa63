"""Models of churn, survival, quick leaves and play style, trained with Spark MLlib."""
