"""DataFrame -> DataFrame operators: parsing, aggregation, windows, joins, ordered state, CDC."""
