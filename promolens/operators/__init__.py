"""DataFrame -> DataFrame operators over the declared table schemas."""
