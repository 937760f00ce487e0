"""Geometry jobs: ingest, audit, repair, subdivision and zone search."""
