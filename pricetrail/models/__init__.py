"""Machine learning and statistical price models, and their evaluation."""
