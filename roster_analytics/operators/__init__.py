"""DataFrame -> DataFrame operators. Column names are parameters; none collects table-sized data."""
