"""Table readers and writers."""

from effectlab.sources.tables import TABLE_COLUMNS, read_table, read_tables
