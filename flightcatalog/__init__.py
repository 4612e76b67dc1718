"""Catalogue drone survey missions with Spark.

The package turns mission archives (KMZ files, i.e. ZIPs holding a KML/WPML
template) into typed mission records with raw and buffered footprints, audits
survey folder trees, decides which surveys still need work, and publishes
per-survey annotation records from spreadsheet rows.  Every operator takes and
returns DataFrames so the work runs on Spark executors at any scale.

Subpackages:

* ``sources``   - readers for archives, templates, folder listings and sheets
* ``functions`` - column expressions: value typing, codes, geodesy, rings
* ``operators`` - table-to-table steps (fields, footprints, surveys, ...)
* ``plans``     - end-to-end jobs built from the operators
* ``sinks``     - writers for sidecar JSON files and datasets
* ``streaming`` - incremental versions of the catalogue jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
