"""Customer features, scores and segments, and the analyses that build on them."""
