"""Label-encoded and masked data for presentations."""
