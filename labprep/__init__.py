"""labprep: Spark jobs that turn instrument files (micrographs and diffraction scans)
into machine-learning datasets.

The package is organised by role:

* ``sources``   - readers that turn file listings into typed DataFrames
* ``functions`` - Column -> Column building blocks (name parsing, TIFF headers, ...)
* ``operators`` - DataFrame -> DataFrame steps (filters, dedup, labels, signals, images)
* ``plans``     - end-to-end jobs that chain the operators and write datasets
* ``streaming`` - incremental versions of the catalog and signal jobs
"""

__version__ = "0.1.0"
