"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``micrographs``, ``diffraction_files``, ``manifest_files``, ``signal_outputs``,
``subset_filters``) and returns a DataFrame. Jobs that produce datasets write them below the
shared folder named by ``spark.checkpoint.dir`` and return what was written.
"""
