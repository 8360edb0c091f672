"""Reading raw sources and crosswalks, publishing views and storing tables."""

from hardwood.sources.raw import load_seed, scan_source
from hardwood.sources.received import ReceivedRows
from hardwood.sources.sinks import KeyedTable, TableStore, bucket_count, materialize_view

__all__ = ["scan_source", "load_seed", "materialize_view", "TableStore", "KeyedTable", "bucket_count", "ReceivedRows"]
