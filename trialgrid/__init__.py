"""trialgrid: Spark DataFrame jobs for clinical-study registry exports and change feeds.

The package is organised by role:

* ``functions`` -- column expressions (registry date rule, list splitting, CSV field codecs).
* ``sources``   -- readers for registry tables, CSV exports and raw export lines.
* ``sinks``     -- versioned, atomically published tables under the session's shared folder.
* ``operators`` -- reusable DataFrame -> DataFrame analyses (quality, frequency, duration, ...).
* ``plans``     -- named jobs that bind the operators to registry tables.
* ``streaming`` -- Structured Streaming jobs over the change feed and landing export files.
"""
