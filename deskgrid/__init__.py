"""deskgrid: set-at-a-time analytics for a shared-space reservation system on Spark.

The package turns the day-to-day work of a meeting-room booking service -
utilisation reports, interval conflicts and availability, booking admission
and approval, check-in validation, no-show lock-outs, organisation and
permission reviews, audit-log statistics and data-quality audits - into
DataFrame jobs that run over whole tables.

Layout:

* ``sources``   - table schemas, loading and conforming, publishing.
* ``functions`` - column expressions shared by the jobs (rounding, ranges).
* ``operators`` - reusable relational building blocks (dense ids, interval
  joins, ordered admission, bulk table changes).
* ``plans``     - the jobs themselves, one module per subject area.
* ``streaming`` - Structured Streaming forms of the event-driven jobs.
"""

from deskgrid.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
