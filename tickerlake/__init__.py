"""tickerlake: daily market bars and portfolio trades on Spark.

The package ingests two feeds (daily price bars and user trades) from batch
files or message streams, validates them, keeps staged tables, and builds the
portfolio marts (positions, portfolio value, profit and loss) and the health
monitors on top of them. Every operator is a plain ``DataFrame -> DataFrame``
function over Spark's own operators; I/O happens only in ``sources`` and
``plans``.

Layout:

* ``functions``  - column helpers: exact rounding, timestamp truncation.
* ``schemas``    - declared schemas of every feed and table.
* ``sources``    - table readers, batch loads, CSV files, message codecs.
* ``operators``  - staging, positions, marts, monitors, quality checks,
                   signals and incremental table maintenance.
* ``plans``      - whole jobs: mart builds, the nightly batch, dashboards.
* ``streaming``  - Structured Streaming ingest, staging and live monitors.
"""

__version__ = "0.1.0"
