"""Loaders for the raw line tables, the bitmap loader, and text sinks."""
from tessera.sources.lines import read_line_table, read_text_dir, split_by_arity, split_by_file
from tessera.sources.records import (
    Parsed,
    parse_codes,
    parse_delimited,
    parse_employees,
    parse_matrix_cells,
    parse_movies,
    parse_points,
    parse_products,
    parse_ratings,
    parse_trips,
    parse_videos,
    read_records,
)
from tessera.sources.sinks import write_table, write_text

__all__ = [
    "Parsed",
    "parse_codes",
    "parse_delimited",
    "parse_employees",
    "parse_matrix_cells",
    "parse_movies",
    "parse_points",
    "parse_products",
    "parse_ratings",
    "parse_trips",
    "parse_videos",
    "read_line_table",
    "read_records",
    "read_text_dir",
    "split_by_arity",
    "split_by_file",
    "write_table",
    "write_text",
]
