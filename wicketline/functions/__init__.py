"""Column-level helpers: JSON paths over VARIANT documents and calendar attributes."""
