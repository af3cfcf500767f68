"""DataFrame -> DataFrame operators over trip tables."""
