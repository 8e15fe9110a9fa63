"""Transformations that compute per-account features from decoded events."""
