"""Feed schemas, readers, landing, write-once partitions and sinks."""

from yardline.sources.feeds import FEED_SCHEMAS, read_feed, read_tables
from yardline.sources.storage import new_output_dir, work_root

__all__ = ["FEED_SCHEMAS", "read_feed", "read_tables", "new_output_dir", "work_root"]
