"""Sources and sinks: landed API intake, response tables and the warehouse store."""
