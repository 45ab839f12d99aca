"""Device lifecycle: classification of known and new devices, and event enrichment."""
