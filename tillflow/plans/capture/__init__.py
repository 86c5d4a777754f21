"""Jobs that publish change events to CDC topics, and consume and audit those topics."""
