"""Fault-tolerant writers that handle reruns, restarts and executor loss."""
