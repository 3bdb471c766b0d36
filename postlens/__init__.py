"""postlens: Spark jobs for archives of posts from removed influence-operation accounts.

The package turns multi-file post releases into typed post tables, per-batch
account-day rollups, a merged table with global account aliases and sampling
strata, exact stratified samples, de-identified exports and descriptive
reports. Every step is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans the work and the cluster runs it.

Layout:

* ``sources``   - reading the raw tables and CSV documents, writing stages.
* ``functions`` - ``Column`` builders (parsing, labels, bands, rounding).
* ``operators`` - reusable distributed operators (gap-free numbering, exact
  quantiles, exact stratified sampling, histograms, correlation, lookups).
* ``plans``     - the jobs and reports themselves.
* ``streaming`` - Structured Streaming versions of ingest and rollup.
"""

__version__ = "0.1.0"
