"""keelson: typing and deduplication of raw JSON change records on Spark.

A stream of change records lands in a *raw* table (an id, the JSON payload,
the extraction time and a load stamp).  A *sync* validates the primary keys of
new records, casts every declared field safely (bad values become NULL and are
listed in the row's ``_meta.errors``), keeps the newest version of every key
by cursor, then extraction time, then raw id, applies change-data-capture
deletes, compacts the raw table to the winning records and publishes raw and
final together as one committed version.

Everything is expressed with DataFrame operations so Catalyst plans it; the
only Python that runs inside tasks is the payload field reader in
:mod:`keelson.functions.payload`, which keeps numbers exactly as written.
"""

from keelson.spec import ColumnSpec, StreamSpec, load_catalog

__all__ = ["ColumnSpec", "StreamSpec", "load_catalog"]
