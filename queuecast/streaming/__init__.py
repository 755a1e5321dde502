"""Streaming jobs: incremental daily volume, panel merges and rolling forecast refresh."""
