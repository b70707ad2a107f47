"""MLlib models that are trained on past seasons, saved, and applied to later seasons."""
