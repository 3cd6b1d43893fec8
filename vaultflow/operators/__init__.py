"""DataFrame operators: decoding, ingest, as-of scans, lifecycles, metrics."""
