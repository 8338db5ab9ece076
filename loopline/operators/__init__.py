"""DataFrame -> DataFrame operators over detector readings."""
