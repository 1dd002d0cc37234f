"""Extract typed snapshots from stored shop pages."""
