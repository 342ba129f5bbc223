"""plateflow: microplate assay analytics on Spark.

Every operator takes long DataFrames that hold many plates at once and keys its work by
``plate_id`` (plus ``read`` or ``analyte`` where a plate carries several), so the number of
plates, not the size of one plate, sets the parallelism.

Subpackages:

* ``sources``   -- reading the assay tables and workbooks, writing reports and quarantine tables
* ``functions`` -- column expressions: well ids, label grammars, number parsing and printing
* ``operators`` -- DataFrame-to-DataFrame building blocks: grids, blanks, standards, calibration
* ``plans``     -- end-to-end jobs over a folder of assay tables
* ``streaming`` -- incremental ingest, streaming reports and upserts
"""

__version__ = "0.1.0"
