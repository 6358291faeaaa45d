"""cropsentinel: crop production risk analytics on Spark.

The package turns a dirty ``region x crop x year`` production panel into
risk features, labels, tree-ensemble predictions, Shapley explanations and
regional reports.  Every public function takes and returns Spark DataFrames
(or takes a SparkSession and a folder of Parquet tables), so the whole chain
runs as distributed Spark jobs.

Sub-packages:

* ``sources``    typed readers and writers for the panel, request log,
                 scenarios, boundary files, node tables and text exports;
* ``functions``  column expressions (number parsing, clipping, risk names);
* ``operators``  DataFrame -> DataFrame building blocks (revisions, imputing,
                 baselines, windows, lookups, tree scoring, TreeSHAP,
                 sampling, metrics, training);
* ``plans``      end-to-end jobs over a folder of tables;
* ``streaming``  Structured Streaming versions of the upsert, serving and
                 hourly demand jobs.
"""

__version__ = "0.1.0"
