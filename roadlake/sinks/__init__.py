"""Writers: lake tables, report files, CSV extracts, object store, search index."""
