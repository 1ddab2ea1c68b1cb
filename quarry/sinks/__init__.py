"""Writers: sorted ``key<TAB>value`` text, sorted cell tables, JDBC (see ``quarry.sources.jdbc``)."""
