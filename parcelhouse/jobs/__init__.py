"""Restartable batch jobs that load, stage, build, validate and export tables."""
