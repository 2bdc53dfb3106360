"""Spark analytics for street counter data: hourly bicycle counts, weather and districts.

Subpackages:

* ``functions`` - Column expressions: parsing, calendar, geometry, statistics.
* ``sources`` - input tables, the consolidated history, district shapes, stored outputs.
* ``operators`` - DataFrame-to-DataFrame steps: cleaning, quality audits, trends,
  commuting patterns, spatial assignment, weather and regression.
* ``plans`` - runnable jobs taking a session and a data folder, including the
  three end-to-end studies.
* ``streaming`` - incremental cleaning of newly arriving count lines.
"""
