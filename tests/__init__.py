"""Library test suite and shared test helpers."""
