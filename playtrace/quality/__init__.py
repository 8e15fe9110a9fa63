"""Data quality checks for records that the feature jobs would drop, duplicate or misinterpret."""
