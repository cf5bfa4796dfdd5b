"""DataFrame -> DataFrame steps over bars, features, models, the feed and validation."""
