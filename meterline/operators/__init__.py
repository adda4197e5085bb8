"""DataFrame -> DataFrame transformations. None reads storage or the clock."""
