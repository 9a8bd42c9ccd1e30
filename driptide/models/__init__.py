"""Models for prediction, pattern discovery and estimating the effect of fluids on outcomes."""
