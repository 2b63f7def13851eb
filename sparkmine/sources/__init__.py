"""Readers and writers: raw tables in, reports and clean tables out."""

from sparkmine.sources.tables import (
    SCHEMAS, read_table, read_text_lines, read_documents, read_csv_table,
    read_interactions, read_vectors, read_edges,
)
from sparkmine.sources.sinks import write_counts, write_table, write_rank_report
