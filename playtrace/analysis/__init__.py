"""Game-wide reports on tilt, action sequences, audience and churn."""
