"""Incremental maintenance of the volume, bar and panel tables as pages land."""
