"""Broker message ingestion: decoding, quarantine, routing and delivery quality."""
