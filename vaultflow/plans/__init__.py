"""Composed jobs: the model tables and the reports built from raw inputs."""
