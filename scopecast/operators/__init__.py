"""Reusable DataFrame -> DataFrame operators (encoding, aggregates, joins,
selection, scaling, least squares, folds, sector and activity summaries,
data checks)."""
