"""Reports composed from the operators, and ``jobs``: one function per report
taking (spark, tables_folder)."""
