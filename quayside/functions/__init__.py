"""Column expressions: declared-type mapping, automatic time formats, UTF-8
byte-width cuts and Z-order values.  All of them run inside Spark's
generated code; none calls back into Python."""
