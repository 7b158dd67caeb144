"""Readers and writers for inputs with explicit schemas, date-partitioned tables and exports."""
