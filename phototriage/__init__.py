"""Spark-native triage of camera-trap photo collections.

The package turns detector output, hand annotations, image embeddings and training logs into
DataFrames that answer the questions of a photo-review and model-training workflow: which photos
hold usable animal shots, which are empty, which are near copies of each other, how to split a
labelled set without leaking near copies, and which checkpoint to keep.

Sub-packages:

* ``sources``   -- declared-schema readers for the tables and files the workflow consumes.
* ``functions`` -- column expressions (box geometry, decisions, file names, keyed randomness).
* ``operators`` -- DataFrame -> DataFrame building blocks (suppression, nesting, splits,
  similarity joins, connected components, evaluation, pixel jobs, models).
* ``plans``     -- named jobs that compose operators over a folder of tables.
* ``sinks``     -- writers for CSV, label files, manifests, bundles and upserted tables.
* ``streaming`` -- Structured Streaming versions of the triage and training-monitor jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
