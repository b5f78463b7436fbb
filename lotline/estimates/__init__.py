"""Sketches, samples and confidence intervals: estimates with a stated error, computed in bounded memory."""
