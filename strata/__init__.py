"""strata: a PySpark warehouse engine that turns raw CRM and ERP feeds into a star schema.

Layers follow the medallion layout: typed *bronze* copies of the feeds, cleansed
*silver* tables, and a *gold* star schema (customer and product dimensions plus a
sales fact at order-line grain). Every transform is a lazy ``DataFrame -> DataFrame``
function so Catalyst can prune columns, push filters into the Parquet scans and
fuse projections; only the loaders in :mod:`strata.sources.warehouse` write data.
"""

from datetime import date

#: Default run date for jobs that compare against "today" (future birth dates,
#: recency). Pass an explicit ``as_of`` to pin another date.
DEFAULT_AS_OF = date(2025, 1, 1)
