"""Sources: JSON Lines files, URLs fetched on the executors."""

from prepflow.sources.json_lines import read_json_lines, read_json_lines_inferred, read_lines
from prepflow.sources.urls import fetch_lines, fetch_to_table, read_json_urls

__all__ = ["fetch_lines", "fetch_to_table", "read_json_lines", "read_json_lines_inferred", "read_json_urls", "read_lines"]
