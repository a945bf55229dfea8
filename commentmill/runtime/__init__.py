"""Core runtime utilities: session setup, shared storage, size checks and concurrent actions."""
