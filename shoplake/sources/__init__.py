"""Readers and writers at the edges of the jobs: raw exports, the layered lake,
CSV text scans, recursive Parquet scans, document collections and the event
topic."""
