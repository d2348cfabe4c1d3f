"""Models trained on silver-layer trips."""
