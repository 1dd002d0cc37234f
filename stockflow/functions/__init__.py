"""Small, side-effect-free column expressions shared by all jobs."""
