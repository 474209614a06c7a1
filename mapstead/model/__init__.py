"""Feature layer schemas: columns, documentation and allowed values."""
