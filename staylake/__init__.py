"""Snapshot analytics for short-term rentals, on Spark.

Dated CSV snapshots of listings, calendars and reviews are loaded into string-typed raw tables
(`ingest`, `streaming`), typed and modelled as a star schema with history (`models`, `plans`),
validated (`quality`) and analysed (`analytics`, `learning`).
"""

__version__ = "0.1.0"
