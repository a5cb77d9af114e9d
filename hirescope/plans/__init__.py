"""Jobs that compose the operators: base snapshots, histories, warehouse, reports."""
