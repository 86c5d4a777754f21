"""Jobs that apply binlog changes to tables and audit the binlog."""
