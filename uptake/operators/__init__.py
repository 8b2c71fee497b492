"""DataFrame -> DataFrame operators of the adoption analysis."""
