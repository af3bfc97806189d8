"""Low-cost approximations with known error bounds: sketches, samples and confidence intervals."""
