"""tripzones: taxi and for-hire trip analytics on Spark DataFrames.

The package reads monthly trip files whose schemas drift, normalizes them to
fixed record types, gives coordinate-only trips a zone with a distributed
point-in-polygon join, and computes heat maps, popularity rankings, density
grids and data-quality reports. Every operator is a ``DataFrame -> DataFrame``
function built from Spark column expressions, so Catalyst can prune, push down
and pipeline the whole plan.

Layout:

- ``functions``: column expressions (casts, time handling, geometry tests,
  number formatting).
- ``sources``: readers and writers (trip tables, monthly files, CSV, JSON,
  GeoJSON, result tables).
- ``operators``: table operators (normalizers, zone assignment, pickups,
  heat maps, rankings, grids, reports, sketches, graph and model jobs).
- ``plans``: complete jobs that take a session and a dataset root.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
