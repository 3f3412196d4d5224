"""Readers: the stored tables, raw snapshot files, manifests and link lists."""
