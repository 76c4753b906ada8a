"""Reading stored tables and landed files, and writing results back."""

from mention_signals.sources.tables import read_landed_bars, read_table
from mention_signals.sources.csv import read_post_export_csv
from mention_signals.sources.sinks import append_table, replace_table, work_dir

__all__ = ["read_landed_bars", "read_table", "read_post_export_csv", "append_table", "replace_table", "work_dir"]
