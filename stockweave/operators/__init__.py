"""Domain operators: pure DataFrame-to-DataFrame functions."""
