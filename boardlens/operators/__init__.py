"""DataFrame -> DataFrame operators of the display-quality pipeline."""
