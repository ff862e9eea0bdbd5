"""tarmac: batch and streaming analytics on Spark for two landing feeds.

* Flight records delivered as JSON lines: parsing with a declared schema,
  quarantine of unreadable lines, one-version-per-flight upserts, profiling
  reports, a cross-validated decision tree that predicts departure delays,
  batch and streaming scoring.
* Photo posts and photo creation times delivered as comma-separated lines:
  validation, a skew-aware inner join written as sorted tab-separated text,
  and the reports built on it.

Every function takes and returns Spark DataFrames; nothing is collected
except model metadata and vocabularies of checked size.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
