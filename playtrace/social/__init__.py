"""Social graph analytics: connected components, communities, influence and duel ratings."""
