"""Application scorecard: labelled sample, development analyses and model."""
