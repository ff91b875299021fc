"""martforge: build and maintain data marts on Spark.

A mart load takes delivered source tables through a fixed chain of stages
(preload, staging, a quality gate, increment, a second gate, move to target,
history and a final gate).  Every stage is a Spark job over DataFrames and
catalog tables; the caller owns the SparkSession.

Packages:

* ``martforge.sources``   -- SQL templates, caller SQL and delivered files.
* ``martforge.operators`` -- table writers and maintenance, quality checks,
  version/change capture, graph and sketch operators.
* ``martforge.functions`` -- reusable Column expressions.
* ``martforge.plans``     -- the marts' stages, whole loads and reports.
* ``martforge.streaming`` -- the same loads driven by Structured Streaming.
"""

__version__ = "0.1.0"
