"""pitwall: predict rare yes/no race outcomes from tables of historical results, on Spark.

The package cleans and joins the raw race tables, derives per-driver and
per-constructor history features, draws exact stratified samples, fits six
kinds of classifier with Spark MLlib (plus a distributed nearest-neighbour
vote), and reports their metrics, ROC curves and confusion matrices as
DataFrames.

Layout:

* ``sources``     reading and writing tables (parquet, CSV, typed tables, uploads)
* ``functions``   column expressions (token nulls, lenient parsing, bands, metrics)
* ``operators``   DataFrame -> DataFrame building blocks (versions, history windows,
                  ordered scans, sampling, preprocessing, models, evaluation)
* ``plans``       the jobs: prepare, train, evaluate and data-quality reports
* ``streaming``   Structured Streaming versions of the current-results and feature jobs
"""

__version__ = "0.1.0"
