"""Reports over the catalog.  Each public job takes ``(spark, catalog_dir)`` and
returns a lazy DataFrame; the DataFrame-level builders it composes take
tables and parameters so they can be reused and tested on hand-made rows."""
