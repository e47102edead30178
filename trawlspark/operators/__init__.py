"""DataFrame -> DataFrame operators of the survey method."""
