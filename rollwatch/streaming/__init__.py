"""Structured Streaming jobs: continuous ingest into the fact store, and per-window key
visibility and trust-chain results emitted once each window closes."""
