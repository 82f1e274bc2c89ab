"""Sources: stored tables, landed ZIP archives, fixed-width records, manifests."""
