"""Structured Streaming jobs over arriving report files.

Reports arrive as Parquet files in a folder and are read with the declared
schema.  Each job keeps its progress in a checkpoint under the shared
checkpoint folder (keyed by job name and source), so a restart resumes without
lost or doubled rows.  Deduplication and aggregation use Spark's state store;
small aggregated results are written per micro-batch as a complete new table
version and swapped in atomically, which makes a replayed batch harmless.
"""
