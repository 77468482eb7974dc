"""Sources and sinks: landed tables, CSV deliveries and stored marts."""
