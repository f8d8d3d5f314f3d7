"""Sources and sinks: delivered inputs, raw CSV loads, stored layers and JDBC."""
