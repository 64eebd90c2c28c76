"""Where batches come from: declared schema files, files on any Hadoop file
system (prefix globs, declared-schema reads, partition reads), and landing
zones held as tables of object listings and object lines."""
