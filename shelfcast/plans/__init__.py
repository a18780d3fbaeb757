"""Jobs and reports over a directory of input tables, each a function of `(spark, data_dir, ...)`.

Jobs write each output table under a fixed name in `output_dir`, overwriting any previous version.
Without `output_dir`, tables go to scratch space and persist until the application ends. A `.sql`
file next to a job defines its result in plain SQL; see `shelfcast.definitions`.
"""
