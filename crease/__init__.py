"""Ball-by-ball cricket statistics on Spark.

The package turns a raw message feed (batting, bowling, match-state and
match-summary messages) and historical scorecards into windowed player
statistics, careers, player catalogues and scouting reports.  Every
operator is a ``DataFrame -> DataFrame`` transformation, so batch jobs and
Structured Streaming jobs share the same logic.

Layout:

* ``crease.functions``  - column expressions (JSON fields, rates, overs).
* ``crease.sources``    - feed archives and streams, scorecard CSVs, stored tables.
* ``crease.operators``  - decoding, validation, windows, careers, catalogue,
  reports, trends, match state and watermark replay analytics.
* ``crease.sinks``      - versioned table publishing, keyed upserts, CSV reports.
* ``crease.streaming``  - Structured Streaming jobs with checkpointed state.
* ``crease.plans``      - end-to-end jobs over a folder of tables.
"""

from crease.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
