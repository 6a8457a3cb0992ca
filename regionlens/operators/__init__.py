"""DataFrame -> DataFrame operators.  Key, date and metric columns are
arguments where an operator serves any two-level (region, country) panel."""
