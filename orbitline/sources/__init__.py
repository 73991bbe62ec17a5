"""Sources and sinks: typed catalog tables, report envelopes, report writers."""
