"""Data quality checks. Each returns result rows; the calling job decides whether to fail."""
