"""Sources and sinks: stored tables, landed CSV, trip archives, weather responses."""
