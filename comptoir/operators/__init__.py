"""Generic DataFrame operators: version selection, numbering, checks, graphs, sampling."""
