"""Jobs that ingest files into the lake and load documents and feeds into the warehouse."""
