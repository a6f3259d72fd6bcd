"""Multi-step jobs: the default cleaning chain, bronze/silver/gold layers,
file-to-file runs with an audit row, and layered refreshes."""
