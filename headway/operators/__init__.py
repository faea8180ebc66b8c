"""DataFrame -> DataFrame steps: flatten, history, ingest, and ordered-neighbour helpers."""
