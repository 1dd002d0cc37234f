"""Estimate the sales of online shops from repeated snapshots of their stock."""

__version__ = "0.1.0"
