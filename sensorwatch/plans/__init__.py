"""Named jobs over stored tables. Each is a function of (spark, tables_dir, ...) returning a
DataFrame; streaming jobs run until their input is drained and return what their sink holds."""
