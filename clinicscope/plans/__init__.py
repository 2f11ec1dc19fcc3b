"""Whole jobs: the nightly refresh, incremental loads and the named report jobs."""
