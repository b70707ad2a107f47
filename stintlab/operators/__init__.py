"""DataFrame building blocks shared by the loaders, analyses, models and streams."""
