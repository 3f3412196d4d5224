"""Writers for summaries, matrices, manifests, ledgers and typed tables."""
