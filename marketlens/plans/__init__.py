"""Reports composed from the operators, as ``DataFrame -> DataFrame`` functions."""
